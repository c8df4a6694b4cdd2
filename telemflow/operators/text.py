"""Text lines and space-separated tokens, and counts of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_lines(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each text: split at every ``\\n``, a preceding ``\\r`` removed.

    Adds ``line_no`` (0-based) and ``line``; the ``keep`` columns are carried along.
    """
    keep = keep or []
    parts = F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "raw")
    return docs.select(*keep, parts).select(
        *keep, F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("raw", r"\r\z", "").alias("line")
    )


def tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token of each line, split on every single space (U+0020).

    Runs of spaces, and leading or trailing ones, give empty tokens; an empty line gives
    one empty token. Case, punctuation, tabs and Unicode are kept. Adds ``pos`` and ``token``.
    """
    keep = keep or []
    parts = F.posexplode(F.split(F.col(line_col), " ", -1)).alias("pos", "token")
    return lines.select(*keep, parts).select(*keep, F.col("pos").cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every token: ``word``, ``count``. Partial counts are combined on the
    map side, so frequent words cost one row per task in the shuffle."""
    words = F.explode(F.split(F.col(line_col), " ", -1)).alias("word")
    return lines.select(words).groupBy("word").count()


def count_lines(counts: DataFrame) -> DataFrame:
    """Counts as ``<word>: <count>`` text lines."""
    return counts.select(F.format_string("%s: %d", F.col("word"), F.col("count")).alias("value"))
