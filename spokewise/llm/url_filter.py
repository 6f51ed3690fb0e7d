"""URL filtering by pattern rules that are found through their rarest word.

A pattern is literal text with three signs: ``||`` at its start stands for the
beginning of the host or of one of its labels, ``^`` for a character that is
neither letter nor digit or for either end, ``*`` for anything. Each rule is
filed under that word of its pattern which the fewest addresses have; only the
rules filed under an address's own words are tried on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_WORD = re.compile(r"[a-z0-9]+")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (``allow`` or ``block``) for addresses that fit ``pattern``, in capitals too with ``any_case``."""
    name: str
    pattern: str
    verdict: str = "block"
    any_case: bool = False

    def words(self) -> list[str]:
        """Words that every fitting address has: those with a boundary on both sides."""
        plain = self.pattern.removeprefix("||").lower()
        closed = ("^" if plain != self.pattern.lower() else "*") + plain + "*"
        return [m[0] for m in _WORD.finditer(closed) if closed[m.start() - 1] != "*" and closed[m.end()] != "*"]

    def expression(self) -> re.Pattern:
        start = r"^(?:[^/]*\.)?" if self.pattern.startswith("||") else ""
        signs = {"*": ".*", "^": r"(?:^|$|[^A-Za-z0-9])"}
        parts = re.split(r"([*^])", self.pattern.removeprefix("||"))
        return re.compile(start + "".join(signs.get(p, re.escape(p)) for p in parts),
                          re.DOTALL | (re.IGNORECASE | re.ASCII if self.any_case else 0))


# Words in a host or path that mark advertising, gambling, adult, drug and link-farm pages.
UNWANTED = tuple(UrlRule(word, f"^{word}^", any_case=True) for word in (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "doubleclick", "escort", "gambling",
    "jackpot", "lottery", "pharmacy", "pills", "poker", "popunder", "porn", "sex", "slots", "spam", "torrent",
    "viagra", "warez", "xxx"))


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it has no ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _LETTERS, _LETTERS.lower()), F.regexp_extract(url, parts, 2)


def read_rules(table: DataFrame) -> list[UrlRule]:
    """The rules in the rows of ``table``: ``pattern`` and, if given, ``name``, ``verdict`` and ``any_case``.

    Every task gets all rules, so a list must fit into its memory. Rows without a pattern are
    ignored. The rules are ordered by pattern, so that reruns agree on equally long ones.
    """
    defaults = {"name": F.col("pattern"), "verdict": F.lit("block"), "any_case": F.lit(False)}
    columns = [F.coalesce(F.col(c), other).alias(c) if c in table.columns else other.alias(c) for c, other in defaults.items()]
    rows = table.where("pattern is not null").select("pattern", *columns).distinct().collect()
    return [UrlRule(**row.asDict()) for row in sorted(rows, key=lambda r: (r["pattern"], r["verdict"], r["name"], r["any_case"]))]


def word_counts(addresses: DataFrame, address: str, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many addresses have each of the words in ``rules``."""
    words = pa.table({"word": pa.array(sorted({word for rule in rules for word in rule.words()}), pa.string())})
    found = F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit("([a-z0-9]+)")))
    counts = (addresses.select(F.explode(found).alias("word"))
              .join(F.broadcast(addresses.sparkSession.createDataFrame(words)), "word", "left_semi")
              .groupBy("word").count())
    return {row["word"]: row["count"] for row in counts.collect()}


def judge(address: Column | str, rules: Sequence[UrlRule], counts: dict[str, int]) -> Column:
    """``rule`` and ``verdict`` of the fitting rule with the longest pattern, else nulls.

    ``address`` is host and path together. Of equally long patterns the first
    in ``rules`` decides. Rules without a word of their own are tried on every
    address.
    """
    filed = defaultdict(list)
    for place, rule in enumerate(rules):
        rarest = min(rule.words(), key=lambda word: (counts.get(word, 0), word), default="")
        filed[rarest].append((-len(rule.pattern), place, rule.expression(), rule.name, rule.verdict))
    filed = dict(filed)

    @F.arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in batches:
            names, verdicts = [], []
            for text in addresses.to_pylist():
                text = text or ""
                tried = [rule for word in {"", *_WORD.findall(text.lower())} for rule in filed.get(word, ())]
                best = min((rule for rule in tried if rule[2].search(text)), key=lambda r: r[:2], default=None)
                names.append(best and best[3])
                verdicts.append(best and best[4])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                             ["rule", "verdict"])

    return judged(address)
