"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of bytes; each filter's strongest answer in a
window goes to a softmax layer. The network is trained here with numpy on labelled texts. A
text's prediction is the mean over all its windows, weighted by their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemflow.llm.blocks import text_blocks
from telemflow.llm.tables import packed

WINDOW = 256
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


class ByteNetwork:
    """``weights``: byte codes, the filters of each width with their offsets, output layer."""

    def __init__(self, languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, code: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.languages, self.widths, self.code = languages, widths, code
        self.weights = [rng.standard_normal((256, code)).astype(np.float32) * 0.5]
        for width in widths:
            self.weights += [draw(width * code, filters), np.zeros(filters, np.float32)]
        self.weights += [draw(len(widths) * filters, max(1, len(languages))), np.zeros(max(1, len(languages)), np.float32)]

    def _strongest(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest answer in each window, and where it is."""
        codes = self.weights[0][windows]
        answers, places = [], []
        for i, width in enumerate(self.widths):
            strings = np.concatenate([codes[:, j : windows.shape[1] - width + 1 + j] for j in range(width)], axis=2)
            found = strings @ self.weights[1 + 2 * i]
            places.append(found.argmax(axis=1) if self.training else None)
            answers.append(found.max(axis=1) + self.weights[2 + 2 * i])
        return np.maximum(np.concatenate(answers, axis=1), 0), places

    training = False

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._softmax(self._strongest(windows)[0])

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.weights[-2] + self.weights[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden, places = self._strongest(windows)
        error = self._softmax(hidden)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights[-2].T) * (hidden > 0)
        out = [np.zeros_like(self.weights[0])]
        for i, (width, place) in enumerate(zip(self.widths, places, strict=True)):
            own = back[:, i * place.shape[1] : (i + 1) * place.shape[1]]
            held = windows[np.arange(len(windows))[:, None, None], place[:, :, None] + np.arange(width)]  # the bytes under each strongest answer
            strings = self.weights[0][held].reshape(*place.shape, width * self.code)
            out += [np.einsum("nfk,nf->kf", strings, own), own.sum(axis=0)]
            to_codes = (own[:, :, None] * self.weights[1 + 2 * i].T).reshape(-1, self.code)
            np.add.at(out[0], held.reshape(-1), to_codes)
        return [*out, hidden.T @ error, error.sum(axis=0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.004, seed: int = 2) -> None:
        """Adam on the cross entropy."""
        rng, step, self.training = np.random.default_rng(seed), 0, True
        mean, spread = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                step += 1
                at = order[start : start + batch]
                for w, g, m, v in zip(self.weights, self._gradients(windows[at], labels[at]), mean, spread, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.training = False


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows of each text (the last one filled up with zeros), the text of each
    and its bytes."""
    lengths = np.diff(bounds)
    count = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    size = np.minimum(lengths[row] - start, WINDOW)
    at = (bounds[row] + start)[:, None] + np.arange(WINDOW)
    held = np.append(data, np.zeros(WINDOW, np.uint8))[at]
    return np.where(np.arange(WINDOW) < size[:, None], held, 0), row, size


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learned from: a fixed third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_languages(docs: DataFrame, per_language: int = 1_000, epochs: int = 6) -> ByteNetwork:
    """Train a network on documents with a language, outside of the held-out third.

    The training set is bounded: an excerpt of up to 1,024 characters from each of
    ``per_language`` documents a language, chosen by hashes of their ids.
    """
    order = F.xxhash64("doc_id", F.lit("training"))
    start = F.pmod(order, F.greatest(F.char_length("text") - 1024, F.lit(0)) + 1).cast("int") + 1
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & (F.char_length("text") > 0))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at", "part"))
    rows = labelled.select("lang", order.alias("at"), F.col("text").substr(start, F.lit(1024)).alias("part")).withColumn("nth", nth)
    rows = sorted((x.at, x.part, x.lang) for x in rows.filter(F.col("nth") <= per_language).collect())
    network = ByteNetwork(sorted({lang for *_, lang in rows}))
    if rows:
        texts = [part.encode() for _, part, _ in rows]
        windows, row, size = windows_of(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        labels = np.array([network.languages.index(lang) for *_, lang in rows])[row]
        full = (size >= WINDOW // 4) | (np.diff(row, prepend=-1) > 0)
        network.train(windows[full], labels[full], epochs)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the
    network has learned no language. All columns stay, but for ones with these two names,
    which are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column("document").field("text")
            letters = [x is not None and bool(own.languages) and LETTER.search(x) is not None for x in texts.to_pylist()]
            names, scores = [], []
            for block in text_blocks(texts, 1 << 17):
                windows, row, size = windows_of(block.data, block.bounds)
                total = np.zeros((len(block), max(1, len(own.languages))))
                for start in range(0, len(windows), 64):
                    part = slice(start, start + 64)
                    np.add.at(total, row[part], own.probabilities(windows[part]) * size[part, None])
                mean = total / np.maximum(1, np.diff(block.bounds))[:, None]
                for known, best, score in zip(letters[block.first : block.first + len(block)], mean.argmax(axis=1).tolist(), mean.max(axis=1).tolist(), strict=True):
                    names.append(own.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, score) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["document", "lang_pred", "score"])

    rest = docs.drop("lang_pred", "score")
    rows = docs.select(packed(rest).alias("document"))
    return rows.mapInArrow(predict, f"document {rest.schema.simpleString()}, lang_pred string, score double").select("document.*", "lang_pred", "score")
