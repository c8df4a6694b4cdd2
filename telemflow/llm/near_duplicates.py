"""Groups of documents that share most of their word shingles, by a metric-space join.

Jaccard distance is a metric, but unrelated documents all lie at a distance of almost 1 from
each other, so that no pivot tells them apart. The join therefore has two steps:

1. *First regions.* Each document sends the first shingles of its set, in an order that all
   documents share. Linked sets have many of them in common. A document drops as many of its
   most common shingles as a link can spare, and documents that still meet at a shingle form a
   region. A passage that many unrelated documents quote is among what is dropped.
2. *Voronoi cells.* Within a region, counts tell exactly which shingles are rare, and sets that
   share none of their rarest ones part. The rest is dealt out to the nearest of some pivots.
   By the triangle inequality, the partner of a set near a border can lie at most twice the
   link distance beyond it; sets within that window are in both cells. Sets linked to a cell's
   pivot are one group already, and leave the cell unless something outside the pivot's reach
   may link to them. Each cell is joined in the same way until it is empty.

A region of up to ``region_rows`` documents is joined within a task. Cells of larger ones are
first dealt out over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemflow.llm.blocks import Block, Words, mix, pair, signed, text_blocks, window_names
from telemflow.llm.components import connected
from telemflow.llm.repeats import whole_groups, with_row_key
from telemflow.llm.tables import packed, written

REGION_ROWS = 20_000
ROW_BYTES = 10_000  # texts of this size count as another row
PIVOTS = 8
#: How many shingles linked sets must have in common among those they send, as percent of a set.
SHARED = 20
#: Shingles in at least one of this many sets are spread over tasks.
COMMON = 200
SPREAD = 1024


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle."""
    words = Words(block, lower=True)
    shingles, out = window_names(words.names, size), []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= size:
            out.append(np.unique(shingles[start : end - size + 1]))
        else:
            whole = words.names[start:end]
            out.append(window_names(pair(whole, np.full(len(whole), len(whole), np.uint64)), len(whole)) if len(whole) else whole)
    return out


def sets_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    return [s for block in text_blocks(texts) for s in shingle_sets(block, size)]


def node_of(shingles: np.ndarray) -> np.uint64:
    """A name for a set; 0 for the empty one."""
    return pair(mix(shingles).sum(keepdims=True), np.array([len(shingles)], np.uint64))[0] if len(shingles) else np.uint64(0)


def sent_and_spared(n: int, percent: int) -> tuple[int, int]:
    """How many of its ``n`` shingles a set sends, and how many of these it may drop.

    Linked sets share at least ``least`` shingles. So the first n - least + k of each, for any
    k, have k in common. Here k is 1 + SHARED percent of the smaller set, and each set drops
    fewer shingles than that.
    """
    least = -(-n * percent // 100)
    return min(n, n - least + 1 + n * SHARED // 100), least * SHARED // 100


def common_in(sets: list[np.ndarray]) -> list[int]:
    """Shingles in many of the sets of a block."""
    if len(sets) < 16:
        return []
    shingles, times = np.unique(np.concatenate(sets), return_counts=True)
    return signed(shingles[times >= max(16, len(sets) // COMMON)]).tolist()


def numbered(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets with their elements numbered from 0, and how many elements there are."""
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    return np.split(flat, np.cumsum([len(s) for s in sets])[:-1]), len(names)


def distances(sets: list[np.ndarray], pivots: list[np.ndarray], percent: int, elements: int) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard distance of each pivot to each set of numbered elements, and whether they are linked."""
    sizes, flat = np.array([len(s) for s in sets]), np.concatenate(sets)
    starts, held, far, linked = np.cumsum(sizes) - sizes, np.zeros(elements, np.int8), [], []
    for pivot in pivots:
        held[pivot] = 1
        both = np.add.reduceat(held[flat], starts, dtype=np.int64)
        held[pivot] = 0
        either = sizes + len(pivot) - both
        far.append(1 - both / either)
        linked.append(100 * both >= percent * either)
    return np.array(far), np.array(linked)


def unsettled(far: np.ndarray, linked: np.ndarray, reach: float) -> np.ndarray:
    """Which members of a cell may have a link that the pivot doesn't explain, given their
    distance to it: all that aren't linked to it, and those within a link of these."""
    return ~linked | (far + reach >= far[~linked].min(initial=9))


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the smallest place that the links a-b connect it with."""
    low = np.arange(size)
    while True:
        least, new = np.minimum(low[a], low[b]), low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def meeting(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Regions of sets that share one of their rarest shingles, directly or through others.
    Linked sets do, as each looks at more of its shingles than a link can leave out."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, flat, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((flat, times[flat], owner))
    flat, nth = flat[order], np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = (nth <= (sizes - -(-sizes * percent // 100))[owner]) & (times[flat] > 1)
    flat, owner = flat[rare], owner[rare]
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    return joined(owner, owner[np.searchsorted(flat, flat)], len(sets))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first member of its group of sets reachable by links."""
    reach = (100 - percent) / 100 + 1e-9
    first, cells = list(range(len(sets))), [(np.arange(len(sets)), False)]
    sets, elements = numbered(sets)

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = i = first[first[i]]
        return i

    while cells:
        cell, is_region = cells.pop()
        if len(cell) < 2:
            continue
        members = [sets[i] for i in cell.tolist()]
        if len(cell) > PIVOTS and not is_region:
            region = meeting(members, percent)
            order = np.argsort(region, kind="stable")
            cells += [(part, True) for part in np.split(cell[order], np.flatnonzero(np.diff(region[order])) + 1)]
            continue
        pivots = np.unique(np.linspace(0, len(cell) - 1, PIVOTS).astype(int))
        far, linked = distances(members, [members[p] for p in pivots], percent, elements)
        for p, near in zip(cell[pivots].tolist(), linked, strict=True):
            for i in cell[near].tolist():
                a, b = sorted((root(i), root(p)))
                first[b] = a
        inside = far <= far.min(axis=0) + 2 * reach
        if inside.sum() > 1.5 * len(cell):  # too close for borders: go on around one pivot
            best = int(np.argmax(linked.sum(axis=1)))
            far, linked, inside = far[[best]], linked[[best]], np.ones((1, len(cell)), dtype=bool)
        inside[:, pivots] = False  # these have met all others
        cells += [(cell[here][unsettled(f[here], near[here], reach)], False) for f, near, here in zip(far, linked, inside, strict=True)]
    return np.array([root(i) for i in range(len(sets))])


def narrowed(rows: DataFrame, percent: int, size: int) -> DataFrame:
    """``meeting`` for regions that are too large for a task. Sets that meet no other are left out."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                sizes = np.array([len(s) for s in sets])
                member = np.repeat(batch.column("member").to_numpy()[block.first : block.first + len(sets)], sizes)
                region = np.repeat(batch.column("region").to_numpy()[block.first : block.first + len(sets)], sizes)
                columns = [pa.array(region), pa.array(member), pa.array(signed(np.concatenate(sets))), pa.array(np.repeat(sizes, sizes))]
                yield pa.RecordBatch.from_arrays(columns, names=["region", "member", "shingle", "n"])

    rows = rows.withColumn("member", F.xxhash64("region", "node"))
    shingles = written(rows.mapInArrow(spread, "region bigint, member bigint, shingle bigint, n bigint"), "region-shingles")
    shared = shingles.groupBy("region", "shingle").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    shared = shingles.join(shared, ["region", "shingle"])
    of_member = Window.partitionBy("member")
    shared = shared.withColumn("nth", F.col("n") - F.count(F.lit(1)).over(of_member) + F.row_number().over(of_member.orderBy("times", "shingle")))
    rare = shared.filter(F.col("nth") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    least = rare.groupBy("region", "shingle").agg(F.min("member").alias("b"))
    found = connected(rare.select("region", "shingle", F.col("member").alias("a")).join(least, ["region", "shingle"]).select("a", "b"))
    found = found.select(F.col("node").alias("member"), "component")
    return written(rows.join(found, "member").select(F.col("component").alias("region"), "node", "text"), "narrow-regions")


def split_regions(rows: DataFrame, percent: int, size: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut regions of more than ``limit`` rows (``region``, ``node``, ``text``) into cells that
    fit, by the steps of ``linked_groups``. Also returns the links to pivots found on the way
    (``a``, ``b``), a table for each round of cuts.

    Sets that are close to each other but not linked can't be cut this way. They are dealt out
    to blocks, and each two blocks are joined.
    """
    reach = (100 - percent) / 100 + 1e-9
    weight = (F.count(F.lit(1)) + F.sum(F.octet_length("text")) / ROW_BYTES).alias("weight")
    done, links, before, are_regions = [], [], None, False
    while True:
        large = rows.groupBy("region").agg(weight).filter(F.col("weight") > limit)
        most = large.agg(F.max("weight")).first()[0]
        if most is None:
            return reduce(DataFrame.unionByName, [*done, rows]), links
        done.append(rows.join(large, "region", "left_anti"))
        rows = rows.join(large.select("region"), "region", "left_semi")
        if not are_regions:
            rows, are_regions = narrowed(rows, percent, size), True
            continue
        if before is not None and most > 0.7 * before:
            break
        before, are_regions = most, False
        nth = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(most)), "node"))
        chosen = rows.select("region", "node").distinct().withColumn("nth", nth).filter(F.col("nth") <= PIVOTS)
        chosen = rows.join(chosen, ["region", "node"]).groupBy("region").agg(F.collect_set(F.struct("node", "text")).alias("pivots"))

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                regions, pivots = batch.column("region").to_numpy(), batch.column("pivots")
                sets = sets_of(batch.column("text"), size)
                far, linked = [None] * len(sets), [None] * len(sets)
                for region in np.unique(regions):
                    at = np.flatnonzero(regions == region).tolist()
                    known = pivots[at[0]].values
                    members, elements = numbered([*(sets[i] for i in at), *sets_of(known.field("text"), size)])
                    found = distances(members[: len(at)], members[len(at) :], percent, elements)
                    for i, values, near in zip(at, found[0].T.tolist(), found[1].T.tolist(), strict=True):
                        far[i] = values
                        linked[i] = [node if n else None for node, n in zip(known.field("node").to_pylist(), near, strict=True)]
                columns = [pa.array(far, pa.list_(pa.float64())), pa.array(linked, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.select(["region", "node", "text"]).columns, *columns], names=["region", "node", "text", "far", "linked"])

        schema = "region bigint, node bigint, text string, far array<double>, linked array<bigint>"
        rows = written(rows.join(chosen, "region").mapInArrow(compared, schema), "region-distances")
        links.append(rows.select(F.col("node").alias("a"), F.explode("linked").alias("b")).filter("b is not null"))
        inside = [F.coalesce(F.get("far", F.lit(i)) <= F.array_min("far") + 2 * reach, F.lit(False)) for i in range(PIVOTS)]
        settled = [F.get("linked", F.lit(i)).isNotNull() for i in range(PIVOTS)]
        borders = rows.groupBy("region").agg(
            (F.sum(sum(i.cast("int") for i in inside)) > 1.5 * F.count(F.lit(1))).alias("close"),
            F.array(*(F.count_if(s) for s in settled)).alias("held"),
            F.array(*(F.min(F.when(~s, F.get("far", F.lit(i)))) for i, s in enumerate(settled))).alias("edges"),
        )
        borders = borders.withColumn("best", F.array_position("held", F.array_max("held")) - 1)
        open_in = [
            F.when(F.when(F.col("close"), F.col("best") == i).otherwise(inside[i]) & (~settled[i] | (F.get("far", F.lit(i)) + reach >= F.get("edges", F.lit(i)))), F.xxhash64("region", F.lit(i)))
            for i in range(PIVOTS)
        ]
        cells = rows.join(borders, "region").select(F.explode(F.array_compact(F.array(*open_in))).alias("region"), "node", "text")
        rows = written(cells, "region-cells")
    blocks = large.select("region", F.ceil(F.col("weight") * 2 / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.xxhash64("region", F.least(b, own), F.greatest(b, own)))
    cut = rows.join(blocks, "region").select(F.explode(others).alias("region"), "node", "text")
    return reduce(DataFrame.unionByName, [*done, cut]), links


def first_regions(texts: DataFrame, common: list[int], percent: int, size: int) -> DataFrame:
    """``node`` and ``component`` of sets that may be linked, directly or through others.

    ``common`` names shingles in a large part of all sets. It only decides how rows are dealt
    out, and in what order shingles are dropped.
    """
    frequent = np.sort(np.array(common, np.int64))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = {int(node_of(s)): s for s in shingle_sets(block, size) if len(s)}
                if not sets:
                    continue
                counts = [sent_and_spared(len(s), percent) for s in sets.values()]
                lengths = [c for c, _ in counts]
                shingles = signed(np.concatenate([s[:c] for s, c in zip(sets.values(), lengths, strict=True)]))
                nodes, spared = np.repeat(signed(np.array(list(sets), np.uint64)), lengths), np.repeat(np.array([s for _, s in counts], np.int32), lengths)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(nodes), pa.array(spared), pa.array(np.isin(shingles, frequent))], names=["shingle", "node", "spared", "common"])

    rows = texts.mapInArrow(sent, "shingle bigint, node bigint, spared int, common boolean")
    of_shingle = Window.partitionBy("shingle", "part")
    rows = rows.select("shingle", "node", "spared", F.when(F.col("common"), F.pmod("node", F.lit(SPREAD))).alias("part")).select(
        *("shingle", "node", "spared", "part"),
        F.min("node").over(of_shingle).alias("low"),
        F.max("node").over(of_shingle).alias("high"),
        F.count(F.lit(1)).over(of_shingle).alias("times"),
    )
    # All rows of a common shingle must sort alike, so its count within a part doesn't matter.
    times = F.when(F.col("part").isNotNull(), F.lit(1 << 62)).otherwise(F.col("times")).alias("times")
    rows = rows.filter("part is not null or low < high").select("node", "shingle", "spared", times)
    rows = rows.repartition("node").dropDuplicates(["node", "shingle"])
    nth = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("times"), "shingle"))
    kept = written(rows.withColumn("nth", nth).filter("nth > spared").select("node", "shingle"), "shared-shingles")
    least = kept.groupBy("shingle").agg(F.min("node").alias("least"))
    return connected(kept.join(least, "shingle").select(F.col("node").alias("a"), F.col("least").alias("b")))


def link_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, region_rows: int = REGION_ROWS) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a similarity of ``percent``.

    Two documents link when 100 * shared shingles >= percent * all their shingles; groups are
    what links connect. Words are what spaces, tabs and line ends separate, with A-Z in lower
    case. A text with fewer words is one shingle, and one without words (or null) links with
    nothing. Reads ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``,
    ``row_key``, ``n_shingles``, ``component_id``, the smallest id of the group, and
    ``component``, a key of the group that doesn't depend on ids. Groups without ids have no
    ``component_id``, and groups that share an id can have the same one. For a text without
    words ``component`` is its ``row_key``.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, common = [], [], []
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                nodes += [node_of(s) for s in sets]
                sizes += [len(s) for s in sets]
                common += [common_in(sets), *[None] * (len(sets) - 1)]
            columns = [pa.array(signed(np.array(nodes, np.uint64))), pa.array(sizes, pa.int64()), pa.array(common, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *columns], names=["doc_id", "row_key", "node", "n_shingles", "common"])

    keyed = with_row_key(docs)
    rows = written(keyed.mapInArrow(measured, "doc_id bigint, row_key bigint, node bigint, n_shingles bigint, common array<bigint>"), "shingle-counts")
    blocks = rows.filter("common is not null").select("common")
    in_blocks = blocks.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    common = [x for x, _ in in_blocks.filter(F.col("count") > blocks.count() / 4).collect()]
    regions = first_regions(keyed.select("text"), common, percent, size)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region", 2_000):
            region, node = table.column("region").to_numpy(), table.column("node").to_numpy()
            sets = [s for chunk in table.column("text").chunks for s in sets_of(chunk, size)]
            at = np.append(np.flatnonzero(np.append(True, region[1:] != region[:-1])), len(region)).tolist()
            first = np.concatenate([a + linked_groups(sets[a:b], percent) for a, b in zip(at, at[1:], strict=False)])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[first])], names=["a", "b"])

    one_row = rows.groupBy("node").agg(F.min("row_key").alias("row_key"))
    chosen = regions.join(one_row, "node").select("row_key", "node", F.col("component").alias("region"))
    members = keyed.select("row_key", "text").join(chosen, "row_key").dropDuplicates(["node"])
    members = written(members.select("region", "node", "text"), "regions")
    cells, cut = split_regions(members, percent, size, region_rows)
    links = cells.repartition("region").sortWithinPartitions("region").mapInArrow(groups, "a bigint, b bigint")
    if cut:
        found = connected(reduce(DataFrame.unionByName, [links, *cut]))
    else:
        found = written(links.selectExpr("a node", "b component").distinct(), "groups")

    ids = rows.groupBy("node").agg(F.min("doc_id").alias("low")).join(found, "node", "left")
    ids = ids.select("node", "low", F.coalesce("component", "node").alias("component"))
    lowest = ids.groupBy("component").agg(F.min("low").alias("component_id"))
    groups_of = rows.join(ids.join(lowest, "component").select("node", "component", "component_id"), "node")
    own = lambda key, group: F.when(F.col("n_shingles") == 0, F.col(key)).otherwise(F.col(group)).alias(group)
    return groups_of.select("doc_id", "row_key", "n_shingles", own("doc_id", "component_id"), own("row_key", "component"))


def without_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Documents without words stay. Of rows of a group that share that id, one stays.
    """
    found = link_near_duplicates(docs, percent, size)
    wordless = (F.col("n_shingles") == 0).alias("wordless")
    first = found.groupBy(wordless, "component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = first.select("first.row_key", "wordless")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), packed(docs).alias("document"))
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))  # equal rows share a key
    return rows.join(kept, "row_key").withColumn("nth", nth).filter("wordless or nth = 1").select("document.*")
