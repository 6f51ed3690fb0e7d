"""Secrets in texts: known forms of keys, and credential values that are hard to guess.

A value after ``password:``, ``token =`` and the like is a secret if an attacker would need
many guesses for it. The value is cut into common words, dates, repeats, keyboard walks and
single characters so that the guesses, multiplied over the pieces, are fewest: the cheapest
way to each character follows from those to the ones before it.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.spelling_variants import letter_runs
from spokewise.llm.tables import stored

MIN_GUESSES = 10.0  # decimal logarithm
RAREST_SHARE = 1 / 50_000  # of all words; so a vocabulary has 50,000 words at most
MAX_UNIT = 16  # characters of the longest unit whose repeats are recognised
MAX_WALK = 32  # keys of the longest keyboard walk

KINDS = ("assign", "access", "hex", "value")
KNOWN_NAMES = r"(?ai:(password|passwd|secret|token|api_?key))"
NAMES = (r"(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
         r"|(?:api|access|private|client)[_-]?key|authorization)")
ASSIGN = re.compile(KNOWN_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CREDENTIAL = re.compile(NAMES + r"""["']?[\x20\t]*[:=][\x20\t]*(?:(?:Basic|Bearer)\x20+)?["']?([^\s"'<>]*[^\s"'<>.,;:!?)\]}])""")
SEPARATOR, NAME_BEFORE = re.compile("[:=]"), re.compile(f"(?:{NAMES})\\Z")
LONGEST_NAME = len("authorization")

DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d", re.ASCII)
YEAR = re.compile(r"(?:19|20)\d\d", re.ASCII)
DATE_GUESSES, YEAR_GUESSES = math.log10(200 * 365.25), math.log10(200)

KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEY_PLACES = {key: (column, row) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
KEY_STEPS = {(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)}  # each row lies half a key to the right


def common_words(docs: DataFrame) -> dict[str, float]:
    """Words of three letters or more and the guesses they take, as decimal logarithms.

    A word with the share s of all words is among the first 1 / s guesses. Words below
    ``RAREST_SHARE`` are left out, which bounds the result whatever the table's size.
    """
    counts = stored(docs.select(F.explode(letter_runs("text", 3)).alias("word")).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {row["word"]: math.log10(total / row["count"])
            for row in counts.where(F.col("count") >= total * RAREST_SHARE).collect()}


def _character_guesses(character: str) -> float:
    if character.isdigit():
        return 1.0
    return math.log10(26) if character.isascii() and character.isalpha() else math.log10(33 if character.isascii() else 100)


def _walks(value: str, start: int) -> Iterator[tuple[int, float]]:
    """Ends and guesses of the keyboard walks of three keys or more from ``start``."""
    turns, last = 0, None
    for end in range(start + 1, min(len(value), start + MAX_WALK)):
        if value[end - 1] not in KEY_PLACES or value[end] not in KEY_PLACES:
            return
        (x, y), (u, v) = KEY_PLACES[value[end - 1]], KEY_PLACES[value[end]]
        step = u - x, v - y
        if step not in KEY_STEPS:
            return
        turns += last not in (None, step)
        last = step
        if end - start >= 2:
            yield end + 1, math.log10(len(KEY_PLACES) * (end + 1 - start)) + turns * math.log10(len(KEY_STEPS))


def guesses(value: str, words: Mapping[str, float], longest: int, enough: float = math.inf) -> float:
    """Decimal logarithm of the fewest guesses that find ``value``; ``longest`` is that of ``words``.

    Once every way takes ``enough`` guesses, the rest of the value is not looked at.
    """
    size, lower = len(value), value.lower() if value.isascii() else value
    fewest, places = {0: 0.0}, [0]
    alike = [0] * (min(MAX_UNIT, size // 2) + 1)  # up to where the value equals itself one unit later
    while (start := heapq.heappop(places)) < size:
        if min(fewest.values()) >= enough:
            return min(fewest.values())
        so_far = fewest.pop(start)
        if so_far >= fewest.get(size, math.inf):
            continue
        pieces = [(start + 1, _character_guesses(value[start]))]
        for end in range(start + 3, min(size, start + longest) + 1):
            if (cost := words.get(lower[start:end])) is not None:
                capitals = sum(map(str.isupper, value[start:end]))
                usual = value[start:end].istitle() or capitals == end - start
                pieces.append((end, cost + math.log10(2) * (min(capitals, 2) if usual else capitals)))
        if value[start].isdigit():
            pieces += [(found.end(), cost) for form, cost in ((DATE, DATE_GUESSES), (YEAR, YEAR_GUESSES))
                       if (found := form.match(value, start))]
        for unit in range(1, len(alike)):
            same = max(start, alike[unit])
            while same + unit < size and value[same] == value[same + unit]:
                same += 1
            alike[unit] = same
            if times := (same - start) // unit:
                once = sum(map(_character_guesses, value[start:start + unit]))
                pieces.append((start + unit * (times + 1), once + math.log10(times + 1)))
        pieces += _walks(lower, start)
        for end, cost in pieces:
            if end not in fewest:
                heapq.heappush(places, end)
            fewest[end] = min(fewest.get(end, math.inf), so_far + cost)
    return fewest[size]


def _assignments(text: str) -> Iterator[int]:
    """Where the name of a credential starts that a colon or an equals sign follows.

    Looking back from the signs is much faster than looking for the names.
    """
    for sign in SEPARATOR.finditer(text):
        end = sign.start()
        while end and text[end - 1] in " \t":
            end -= 1
        end -= end > 0 and text[end - 1] in "\"'"
        if name := NAME_BEFORE.search(text, max(0, end - LONGEST_NAME), end):
            yield name.start()


def _matches(pattern: re.Pattern, text: str, starts: list[int]) -> Iterator[re.Match]:
    """Matches from some of the ``starts``, leftmost first and without overlaps."""
    last = 0
    for start in starts:
        if start >= last and (match := pattern.match(text, start)):
            last = match.end()
            yield match


def find_secrets(text: str, words: Mapping[str, float], longest: int, min_guesses: float = MIN_GUESSES
                 ) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end and guesses (at least) of each secret, by start; only values have guesses."""
    named = list(_assignments(text))
    found = [("assign", *m.span(), None) for m in _matches(ASSIGN, text, named) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    known = list(found)
    for match in _matches(CREDENTIAL, text, named):
        start, end = match.span(1)
        if any(start < other_end and other_start < end for _, other_start, other_end, _ in known):
            continue
        if (number := guesses(match[1], words, longest, min_guesses)) >= min_guesses:
            found.append(("value", start, end, number))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(text: Column | str, words: Mapping[str, float], min_guesses: float = MIN_GUESSES) -> Column:
    """The secrets of each whole text as structs of ``kind``, ``start``, ``end`` and ``guesses``.

    ``assign`` is a credential's name with a value of at least 12 characters, ``access`` a
    key id, ``hex`` a long hexadecimal number, and ``value`` any other value after a
    credential's name that takes at least ``10 ** min_guesses`` guesses; it never overlaps the
    others. Places are code points, the end exclusive. Null and empty texts have none.
    """
    longest = max(map(len, words), default=0)

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, guesses: double>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "guesses"), span))
                             for span in find_secrets(text.as_py() or "", words, longest, min_guesses)] for text in texts], kind)

    return scanned(text)
