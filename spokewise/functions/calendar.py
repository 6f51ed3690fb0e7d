"""Calendar columns of the date dimension, all derived from one date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names, independent of the JVM locale.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _pick(names: list[str], index: Column) -> Column:
    """names[index - 1] for a 1-based index."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_columns(d: Column) -> list[Column]:
    """The 25 calendar attributes of date ``d``.

    Weeks start on Sunday and 1 January is always in week 1.
    """
    year, month, day = F.year(d), F.month(d), F.dayofmonth(d)
    dow = F.dayofweek(d)  # Sunday = 1
    doy = F.dayofyear(d)
    jan1_dow = F.dayofweek(F.make_date(year, F.lit(1), F.lit(1)))
    quarter = F.quarter(d)
    month_name = _pick(MONTH_NAMES, month)
    day_name = _pick(DAY_NAMES, dow)
    month_end = d == F.last_day(d)
    return [
        (year * 10000 + month * 100 + day).cast("int").alias("date_key"),
        d.alias("full_date"),
        day.alias("day_number"),
        day_name.alias("day_name"),
        F.substring(day_name, 1, 3).alias("day_short"),
        dow.alias("day_of_week"),
        doy.alias("day_of_year"),
        (F.floor((doy + jan1_dow - 2) / 7) + 1).cast("int").alias("week_of_year"),
        month.alias("month_number"),
        month_name.alias("month_name"),
        F.substring(month_name, 1, 3).alias("month_short"),
        quarter.alias("quarter_number"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        year.alias("year_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.substring(month_name, 1, 3), F.lit(" "), year.cast("string")).alias("month_year"),
        (year * 100 + month).cast("int").alias("month_year_sort"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_business_day"),
        (day == 1).alias("is_month_start"),
        month_end.alias("is_month_end"),
        ((day == 1) & (month % 3 == 1)).alias("is_quarter_start"),
        (month_end & (month % 3 == 0)).alias("is_quarter_end"),
        (doy == 1).alias("is_year_start"),
        ((month == 12) & (day == 31)).alias("is_year_end"),
    ]
