"""Find personal data by anchors: short strings that every occurrence holds.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, schemes and words
that announce an identifier. Around each anchor a small parser with fixed rules finds where
the address or number begins and ends, and checks it.

Kinds: ``email``, ``ip``, ``card`` (16 to 19 digits with a valid check digit), ``phone``,
``login`` (a URL that names a user) and ``account`` (a number announced by a word such as
"IBAN" or "account"; an IBAN needs valid check digits).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from telemflow.llm.blocks import texts_of
from telemflow.llm.tables import packed

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
CUES = ("iban", "account", "acct", "passport", "ssn")
ANNOUNCED = re.compile(r"(?: ?(?:no\.?|number|nr\.?))?[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": "@", "+": "+", "://": ":"} | dict.fromkeys("0123456789", "0")
    anchors |= {form: "#" for cue in CUES for form in (cue, cue.upper(), cue.capitalize())}
    for anchor, kind in anchors.items():
        found.add_word(anchor, kind)
    found.make_automaton()
    return found


ANCHORS = _automaton()


def valid_card(digits: str) -> bool:
    """16 to 19 digits whose check digit is right (Luhn)."""
    doubled = [int(d) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def valid_account(number: str) -> bool:
    """An IBAN with valid check digits, or digits alone."""
    number = re.sub("[ -]", "", number)
    return number.isdigit() or int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what is found, by kind and start."""
    found, over = [], dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        over[kind] = end  # text under a match is used up, valid or not
        if valid:
            found.append((kind, start, end))

    for last, anchor in ANCHORS.iter(text):
        if anchor == "0":
            if last >= over["card"] and (match := DIGITS.match(text, last)):
                keep("card", last, match.end(), valid_card(re.sub("[ -]", "", match[0])))
            if last >= over["ip"]:
                if match := ADDRESS.match(text, last):
                    keep("ip", last, match.end(), all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in match[0].split(".")))
                else:
                    over["ip"] = last + 1
                    while text[over["ip"] : over["ip"] + 1] in DIGIT:
                        over["ip"] += 1
        elif anchor == "@":
            start = last
            while start > over["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (match := DOMAIN.match(text, last + 1)):
                keep("email", start, match.end(), True)
        elif anchor == "+":
            if last >= over["phone"] and (match := PHONE.match(text, last)):
                keep("phone", last, match.end(), 8 <= sum(c in DIGIT for c in match[0]) <= 15)
        elif anchor == ":":
            start = last - 2
            while start > over["login"] and text[start - 1].isalpha():
                start -= 1
            if start < last - 2 and (match := LOGIN.match(text, last - 2)):
                keep("login", start, match.end(), True)
        elif last >= over["account"] and (match := ANNOUNCED.match(text, last + 1)):
            keep("account", match.start(1), match.end(1), valid_account(match[1]))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


DIGIT = frozenset("0123456789")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to documents: the kind, start and end of each span in ``text``.

    Positions count characters, ends are exclusive; spans are sorted by kind (in the order
    of ``KINDS``) and start. A null text has none. All columns stay, but for one with this
    name, which is replaced.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(text)] for text in texts_of(batch.column("document").field("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(spans, kind)], names=["document", "personal_data"])

    rest = docs.drop("personal_data")
    rows = docs.select(packed(rest).alias("document"))
    return rows.mapInArrow(search, f"document {rest.schema.simpleString()}, personal_data {SPANS}").select("document.*", "personal_data")
