"""Render multi-party dialogues from each participant's point of view.

For every participant of a dialogue there is one rendering, in which that speaker is the
assistant and all others are users with their names. The mask covers what the assistant
says, so a model learns to speak for each party in turn. DataFrame functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<|start|>", "<|end|>\n"
UNNAMED = "unknown"


def _turn(turn: Column, speaker: Column) -> Column:
    """One turn as seen by a speaker: its header, and its content with the closing mark."""
    own = turn["role"] == speaker
    header = F.when(turn["role"] == "system", F.lit("system")).when(own, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), turn["role"]))
    return F.struct(F.concat(F.lit(OPEN), header, F.lit("\n")).alias("header"), F.concat(turn["text"], F.lit(CLOSE)).alias("content"), own.alias("own"))


def rotate_perspectives(turns: DataFrame, turns_per_row: int = 256) -> DataFrame:
    """One row for each dialogue and participant: ``conv_id``, ``part``, ``speaker``,
    ``n_turns``, ``text`` and ``mask``, the stretches of ``text`` to learn from (start and
    end in characters).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Every role but ``system`` is a
    participant. A turn without a role belongs to a user "unknown", and a null text is empty.
    ``<|`` in names and texts becomes ``< |``, so that no text can pass for a mark. Turns go
    by number, null first; turns with one number go by role, then text, and repeated rows
    stay. Rows without ``conv_id`` are dialogues of one turn each, as nothing connects them.

    A dialogue with more than ``turns_per_row`` turns comes in several parts, so that no row
    or task has to hold all of a huge one. ``part`` counts them from 0. Every participant has
    a row for each part, also where they are silent, so their parts together are the dialogue.
    """
    plain = lambda c: F.replace(F.coalesce(F.col(c), F.lit(UNNAMED if c == "role" else "")), F.lit("<|"), F.lit("< |"))
    alone = F.col("conv_id").isNull()
    dialogue = F.when(alone, F.concat(F.lit("turn "), F.xxhash64("turn", "role", "text"))).otherwise(F.concat(F.lit("id "), F.col("conv_id").cast("string")))
    # Turns are numbered within blocks of turn numbers, and the blocks' sizes give where each begins.
    block = F.coalesce(F.floor(F.col("turn") / turns_per_row), F.lit(-(1 << 63)))
    rows = turns.select(dialogue.alias("dialogue"), "conv_id", block.alias("block"), "turn", plain("role").alias("role"), plain("text").alias("text"))
    blocks = rows.groupBy("dialogue", "block").agg(F.count(F.lit(1)).alias("size"), F.collect_set("role").alias("roles"))
    whole = Window.partitionBy("dialogue")
    earlier = F.sum("size").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    speakers = F.array_distinct(F.filter(F.flatten(F.collect_set("roles").over(whole)), lambda role: role != "system"))
    blocks = blocks.select("dialogue", "block", F.coalesce(earlier, F.lit(0)).alias("earlier"), speakers.alias("speakers"))
    order = Window.partitionBy("dialogue", "block").orderBy("turn", "role", "text")
    rows = rows.withColumn("nth", F.row_number().over(order)).join(blocks, ["dialogue", "block"]).withColumn("nth", F.col("earlier") + F.col("nth") - 1)
    size = F.when(alone, 1).otherwise(turns_per_row)
    first = F.when(F.col("nth") % size == 0, F.col("speakers"))  # one copy for each part is enough
    rows = rows.select("dialogue", "conv_id", F.floor(F.col("nth") / size).alias("part"), "nth", "role", "text", first.alias("speakers"))
    dialogues = rows.groupBy("dialogue", "conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("nth", "role", "text"))).alias("turns"), F.first("speakers", ignorenulls=True).alias("speakers")
    )
    seen = dialogues.withColumn("speaker", F.explode("speakers")).withColumn("seen", F.transform("turns", lambda x: _turn(x, F.col("speaker"))))
    ends = F.aggregate(
        "seen",
        F.array(F.lit(0)),
        lambda ends, x: F.concat(ends, F.array(F.element_at(ends, -1) + F.char_length(x["header"]) + F.char_length(x["content"]))),
    )
    stretches = F.transform("seen", lambda x, i: F.struct(x["own"].alias("own"), (F.get("ends", i) + F.char_length(x["header"])).alias("start"), F.get("ends", i + 1).alias("end")))
    mask = F.transform(F.filter(stretches, lambda x: x["own"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return seen.withColumn("ends", ends).select(
        "conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("seen", lambda x: F.concat(x["header"], x["content"])), "").alias("text"),
        mask.alias("mask"),
    )
