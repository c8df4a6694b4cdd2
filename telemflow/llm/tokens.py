"""Byte-level BPE encoding that encodes text shared across documents once.

Texts are cut into chunks where a rolling hash of the last characters says so, hence alike
wherever the same passage occurs. A chunk that was seen before keeps its tokens. A cut can
fall anywhere, also within a word, so tokens next to it may be wrong. Each join of two
chunks is repaired: the text around it is encoded anew, from the last point before it to
the first point after it where the tokenizer always separates. From there on the new tokens
agree with those of the chunks. Such a point lies between a character that isn't white
space and white space that follows, as no token of this kind of vocabulary spans it. Where
a chunk has no such point, the repair goes on through the next one.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from telemflow.llm.blocks import mix, texts_of
from telemflow.llm.tables import packed

CHUNK_CHARS = 512
#: How much one Python worker may hold, with about 150 bytes of Python objects for each entry.
HELD_BYTES = 40 << 20
#: The tokenizers library returns about a kilobyte for each piece.
PIECES_AT_ONCE = 10_000
#: Unicode's white space.
SPACE = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def chunk_ends(text: str, expected: int = CHUNK_CHARS) -> list[int]:
    """Ends of the chunks of a text, each chosen by the eight characters before it."""
    if len(text) <= 8:
        return [len(text)] if text else []
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    rolling, span = points, 1
    while span < 8:
        rolling, span = rolling[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + rolling[span:], span * 2
    ends = np.flatnonzero(mix(rolling) % np.uint64(expected) == 0) + 8
    return ends.tolist() if len(ends) and ends[-1] == len(text) else [*ends.tolist(), len(text)]


class Codec:
    """Encodes and decodes with one tokenizer file, and holds what it has encoded."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        if (steps["pre_tokenizer"] or {}).get("type") != "ByteLevel" or steps["normalizer"] or steps["post_processor"]:
            raise ValueError(f"not a plain byte-level vocabulary: {path}")
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        letters = _byte_letters()
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was held before; pieces still in use move on
        self.chunks: dict[str, tuple[str, bytes, str]] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self.held > HELD_BYTES:
            self.older, self.pieces, self.chunks, self.held = self.pieces, {}, {}, 0
        plans, repairs = [], []
        new: dict[str, list[str]] = {}
        for text in texts:
            start, cuts = 0, []
            for end in chunk_ends(text):
                cuts.append(chunk := text[start:end])
                if chunk not in self.chunks and chunk not in new:
                    new[chunk] = PIECE.findall(chunk)
                start = end
            plans.append(cuts)
        self._learn({piece for pieces in new.values() for piece in pieces[1:-1]})
        for chunk, pieces in new.items():
            inner = b"".join(map(self.pieces.__getitem__, pieces[1:-1]))
            self.chunks[chunk] = (pieces[0], inner, pieces[-1]) if len(pieces) > 1 else (chunk, b"", None)
            self.held += 3 * len(chunk) + 300
        for cuts in plans:
            out, edge = [], ""
            for chunk in cuts:
                head, inner, tail = self.chunks[chunk]
                edge += head
                if tail is not None:
                    out += [edge, inner]
                    edge = tail
            repairs.append([*out, edge])
        self._learn({piece for parts in repairs for edge in parts[::2] for piece in PIECE.findall(edge)})
        encoded = []
        for parts in repairs:
            for at in range(0, len(parts), 2):
                parts[at] = b"".join(map(self.pieces.__getitem__, PIECE.findall(parts[at])))
            encoded.append(np.frombuffer(b"".join(parts), "<u4"))
        return encoded

    def _learn(self, pieces: set[str]) -> None:
        wanted = [x for x in pieces if x not in self.pieces]
        new = [x for x in wanted if x not in self.older]
        known = {x: self.older[x] for x in wanted if x in self.older}
        for start in range(0, len(new), PIECES_AT_ONCE):
            part = new[start : start + PIECES_AT_ONCE]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                ids = found.ids
                known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self.pieces |= known
        self.held += sum(2 * len(x) + 150 for x in known)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


_codecs: dict[str, Codec] = {}


def _codec(path: str) -> Codec:
    """One codec for each Python worker, so that tasks share what it holds.

    A task has one core, so the tokenizers library gets one thread. Each further thread would
    also hold memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, tokenizer_path: str, packed_ids: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` (the text that the ids give back) to documents.

    The ids equal those of the tokenizers library without special tokens added; a special
    token's own string in a text is that token. They are an array, or with ``packed_ids`` a
    binary of little-endian unsigned 32-bit integers. A null text counts as empty. All columns
    stay, but for ones with these two names, which are replaced. ``tokenizer_path`` must be
    readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = codec.encode(texts_of(part.column("document").field("text")))
                if packed_ids:
                    column = pa.array([x.tobytes() for x in ids], pa.binary())
                else:
                    ends = np.cumsum([0, *map(len, ids)])
                    column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("document"), column, pa.array(map(codec.decode, ids), pa.string())], names=["document", "token_ids", "decoded"])

    kind = "binary" if packed_ids else "array<int>"
    rest = docs.drop("token_ids", "decoded")
    rows = docs.select(packed(rest).alias("document"))
    return rows.mapInArrow(encode, f"document {rest.schema.simpleString()}, token_ids {kind}, decoded string").select("document.*", "token_ids", "decoded")
