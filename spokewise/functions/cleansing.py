"""Column expressions for cleansing raw extract values.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-to-label mappings applied to trimmed, upper-cased codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country codes written out in full; anything else passes through trimmed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

NOT_AVAILABLE = "n/a"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code, compared after trimming and upper-casing, to its label."""
    code = F.upper(F.trim(col(c)))
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(F.lit(default))


def normalize_country(c) -> Column:
    """Full country names: codes expanded, blank or NULL to 'n/a', else trimmed."""
    trimmed = F.trim(col(c))
    code = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE))
    for key, label in COUNTRY_CODES.items():
        expr = expr.when(code == key, F.lit(label))
    return expr.otherwise(trimmed)


def category_id(prd_key) -> Column:
    """Characters 1-5 of a product key with '-' changed to '_'."""
    return F.translate(F.substring(col(prd_key), 1, 5), "-", "_")


def product_number(prd_key) -> Column:
    """Characters 7 onward of a product key, trailing spaces removed."""
    return F.rtrim(F.substr(col(prd_key), F.lit(7)))


def parse_int_date(c) -> Column:
    """A yyyyMMdd integer as a date; 0, wrong length or an impossible day give NULL."""
    text = col(c).cast("string")
    return F.when((col(c) != 0) & (F.length(text) == 8),
                  F.try_to_date(text, "yyyyMMdd"))


def repaired_sales(sales="sls_sales", quantity="sls_quantity", price="sls_price") -> Column:
    """Sales recomputed as quantity * |price| when NULL, negative or inconsistent.

    A comparison with a NULL operand is not a difference; the recomputed value
    is NULL when quantity or price is.
    """
    s, q, p = col(sales).cast("bigint"), col(quantity).cast("bigint"), col(price).cast("bigint")
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s < 0) | (s != expected), expected).otherwise(s)


def repaired_price(sales="sls_sales", quantity="sls_quantity", price="sls_price") -> Column:
    """Price from raw sales / quantity, truncated, when NULL or negative."""
    s, q, p = col(sales).cast("bigint"), col(quantity).cast("bigint"), col(price).cast("bigint")
    return F.when(p.isNull() | (p < 0), _int_div(s, q)).otherwise(p)


def _int_div(a: Column, b: Column) -> Column:
    """a div b truncated toward zero; NULL when b is 0 or either is NULL.

    ``%`` keeps the dividend's sign, so ``a - a % b`` divides exactly.
    """
    return F.when(b != 0, ((a - a % b) / b).cast("bigint"))


def strip_prefix(c, prefix: str) -> Column:
    """Remove a leading prefix, compared ignoring case."""
    c = col(c)
    return F.when(F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separators(c, sep: str = "-") -> Column:
    return F.translate(col(c), sep, "")


def null_future(c, as_of) -> Column:
    """NULL for a date later than ``as_of``; no lower bound."""
    return F.when(col(c) <= F.lit(as_of), col(c))


def match_key(c) -> Column:
    """String key compared ignoring case and trailing spaces."""
    return F.upper(F.rtrim(col(c)))


def date_key(d, start=None, end=None) -> Column:
    """yyyyMMdd of a date, NULL outside [start, end] when bounds are given."""
    d = col(d)
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    if start is not None:
        key = F.when((d >= F.lit(start)) & (d <= F.lit(end)), key)
    return key.cast("int")


def key_to_date(k) -> Column:
    """The date of a yyyyMMdd key."""
    k = col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)
