"""Find secrets: values with a tell-tale form, and strings too random to be language.

Three forms are taken as they are: ``assign`` (a value given to a name such as "password"),
``access`` (an access key id) and ``hex`` (a long hexadecimal string). Further long strings
(``random``) go through a battery of three tests in the encoding that their characters suggest:

* chi-squared: are the encoding's characters used evenly? Short strings can't fill 64 cells, so
  characters that are about as frequent in words share one.
* runs: do small letters, capitals and digits alternate often?
* serial correlation: do vowels and consonants (in hexadecimal, values) ignore what came before?

Their weighted sum gives one probability, so that a test that can't tell much about a short
string doesn't hide what the others find. Over the strings of a document the rate of false
discoveries is controlled (Benjamini-Hochberg); longer strings, where the tests can tell more,
get more of the allowance. Plain numbers and UUIDs are never taken: they are how ids look.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from telemflow.llm.blocks import texts_of
from telemflow.llm.tables import packed

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ID = re.compile(r"[0-9]+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")


class Encoding(NamedTuple):
    """How to test strings of one encoding, and how ordinary strings in it do.

    ``weights`` belong to the tests in the order chi-squared, runs, serial correlation. ``usual``
    is the mean of their weighted sum for ordinary strings and ``spread`` its deviation times the
    root of the length, wide enough for the upper thousandth.
    """

    cells: tuple[str, ...]
    weights: tuple[float, float, float]
    usual: float
    spread: float


SMALL = ("aeiou", "strnlcdmp", "bfghvwy", "jkqxz")
#: From narrow to wide; the first three hold letters of one case. Fitted to separate random strings
#: from 15,000 paths and names of installed software (base64), from words and numbers joined
#: (base32, base36) and from text written in hexadecimal.
ENCODINGS = {
    "hex": Encoding(("01", "23", "45", "67", "89", "ab", "cd", "ef"), (-1.0, 0.3, 0.5), -0.98, 1.11),
    "base32": Encoding((*SMALL, "234567"), (-0.35, 1.0, 0.5), -0.31, 0.76),
    "base36": Encoding((*SMALL, "0123456789"), (-0.1, 1.0, 0.36), -0.13, 0.53),
    "base64": Encoding((*SMALL, "AEIOUSTRNLCDMP", "BFGHVWYJKQXZ", "0123456789", "+/"), (-0.43, 1.0, 0.63), -0.84, 1.47),
}


def below(z: float) -> float:
    """The standard normal distribution."""
    return math.erfc(-z / math.sqrt(2)) / 2


def encoding_of(value: str) -> str:
    """The narrowest encoding that has all characters of ``value``."""
    if value in (value.lower(), value.upper()):
        used = set(value.lower())
        return next((name for name, x in ENCODINGS.items() if used <= set("".join(x.cells))), "base64")
    return "base64"


def unevenness(value: str, cells: tuple[str, ...]) -> float:
    """Chi-squared for even use of all characters in ``cells``, for each character of ``value``."""
    share = len(value) / sum(map(len, cells))
    return sum((sum(map(value.count, cell)) - share * len(cell)) ** 2 / (share * len(cell)) for cell in cells) / len(value)


def changes(value: str) -> float:
    """The share of neighbours that belong to different runs of small letters, capitals or digits."""
    kinds = [(c.isdigit(), c.isupper(), c.islower()) for c in value]
    return sum(a != b for a, b in pairwise(kinds)) / (len(value) - 1)


def correlation(numbers: list[int]) -> float:
    """The correlation of each number with the next; 1 if all are equal."""
    mean = sum(numbers) / len(numbers)
    spread = sum((x - mean) ** 2 for x in numbers)
    return sum((a - mean) * (b - mean) for a, b in pairwise(numbers)) / spread if spread else 1.0


def looks_random(value: str) -> float:
    """How likely an ordinary string would look as random as this one in all tests together."""
    if ID.fullmatch(value):
        return 1.0
    value = value.rstrip("=").replace("-", "+").replace("_", "/")
    name = encoding_of(value)
    encoding = ENCODINGS[name]
    if name != "base64":
        value = value.lower()
    numbers = [int(c, 16) if name == "hex" else (1 if c in "aeiouAEIOU" else -1) * c.isalpha() for c in value]
    tests = (unevenness(value, encoding.cells), changes(value), correlation(numbers))
    total = sum(weight * test for weight, test in zip(encoding.weights, tests, strict=True))
    return below((encoding.usual - total) * math.sqrt(len(value)) / encoding.spread)


def discoveries(chances: list[float], lengths: list[int], rate: float) -> list[bool]:
    """Which to accept so that about ``rate`` of them are wrong, weighted by length."""
    mean = sum(lengths) / max(1, len(lengths))
    weighted = [p * mean / n for p, n in zip(chances, lengths, strict=True)]
    ranked = sorted(weighted)
    limit = max((p for k, p in enumerate(ranked, 1) if p <= rate * k / len(ranked)), default=-1)
    return [p <= limit for p in weighted]


def outside(strings: list[re.Match], taken: list[tuple[int, int]]) -> list[re.Match]:
    """Strings that overlap none of the spans ``taken``; both are sorted by start."""
    free, at, last = [], 0, 0
    for m in strings:
        while at < len(taken) and taken[at][0] < m.end():
            last = max(last, taken[at][1])
            at += 1
        if last <= m.start():
            free.append(m)
    return free


def find_spans(text: str, rate: float = 0.01) -> list[tuple[str, int, int]]:
    """Kind, start and end of what is found, by start and kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    strings = outside(list(LONG.finditer(text)), sorted((a, b) for _, a, b in found))
    passed = discoveries([looks_random(m[0]) for m in strings], [len(m[0]) for m in strings], rate)
    found += [("random", m.start(), m.end()) for m, ok in zip(strings, passed, strict=True) if ok]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Add ``secrets`` to documents: the kind, start and end of each span in ``text``.

    ``rate`` is the share of false discoveries to allow among strings found by their
    randomness. Positions count characters, ends are exclusive; spans are sorted by start and
    kind. A null text has none. All columns stay, but for one with this name, which is
    replaced.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(text, rate)] for text in texts_of(batch.column("document").field("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(spans, kind)], names=["document", "secrets"])

    rest = docs.drop("secrets")
    rows = docs.select(packed(rest).alias("document"))
    return rows.mapInArrow(search, f"document {rest.schema.simpleString()}, secrets {SPANS}").select("document.*", "secrets")
