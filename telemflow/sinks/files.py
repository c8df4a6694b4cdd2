"""File sinks: CSV and text copies, staged batch files, and published datasets."""

from __future__ import annotations

import re
import uuid
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The name of the data file in a published dataset that has one.
ONLY_FILE = "part-00000.parquet"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def made_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` if it is missing and return its full URI.

    Hadoop resolves the path once, so tasks write to the store that Spark reads, and a job
    that has nothing to write still leaves an empty folder to read.
    """
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p)
    return full_uri(spark, path)


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and store that Hadoop resolves it to."""
    fs, p = _jvm_fs(spark, path)
    return re.sub("^file:/(?!/)", "file:///", fs.makeQualified(p).toString())


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether something exists at ``path``."""
    fs, p = _jvm_fs(spark, path)
    return fs.exists(p)


def arrow_filesystem(uri: str):
    """A pyarrow filesystem and path for a Hadoop-style URI, for writes made by tasks.

    Hadoop's ``s3a://`` and ``s3n://`` name the same objects as ``s3://``; a bare path is local.
    """
    from pyarrow import fs as pafs

    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            uri = "s3://" + uri[len(scheme):]
    return pafs.FileSystem.from_uri(uri)


def write_csv_copy(df: DataFrame, path: str) -> None:
    """Headerless CSV at ``path``; fails when ``path`` exists (never overwrites)."""
    df.write.mode("errorifexists").option("header", "false").csv(path)


def write_lines(df: DataFrame, path: str) -> None:
    """A one-column text DataFrame as text files at ``path``; fails when ``path`` exists."""
    df.write.mode("errorifexists").text(path)


# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _path_value(v) -> str:
    """A key value as a folder name that Spark's partition discovery reads back."""
    from urllib.parse import quote

    return NULL_PARTITION if v is None else quote(str(v), safe="")


def write_group_files(df: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """One Parquet file per distinct ``keys`` value, at ``<root>/k1=v1/k2=v2/.../part-0.parquet``.

    For layouts of many small, exactly cut files (one per count batch) Spark's writers
    spend most of their time opening writers and committing files. Here rows are
    hash-partitioned and sorted on the keys, and each task writes its groups' files
    directly, one pass over its rows. Each file is written under a hidden name and then
    renamed, so readers never see a partial file; writing a group again replaces its file,
    so task retries and replays are harmless. The folder layout is the one Spark's
    partition discovery reads back. Returns one row per file: the keys and its row count.
    """
    base = made_folder(df.sparkSession, root)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [T.StructField("rows", T.LongType())])
    data_cols = [c for c in df.columns if c not in keys]

    def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        filesystem, base_path = arrow_filesystem(base)
        done: list[tuple] = []
        pending: list[pa.Table] = []
        current = None

        def flush():
            if current is None or not pending:
                return
            table = pa.concat_tables(pending).select(data_cols)
            folder = base_path + "/" + "/".join(f"{k}={_path_value(v)}" for k, v in zip(keys, current))
            filesystem.create_dir(folder, recursive=True)
            tmp = f"{folder}/.part-0.parquet.{uuid.uuid4().hex}"
            pq.write_table(table, tmp, filesystem=filesystem)
            filesystem.move(tmp, f"{folder}/part-0.parquet")
            done.append(tuple(current) + (table.num_rows,))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            table = pa.Table.from_batches([batch])
            # Rows are sorted by the keys: a group starts wherever any key changes.
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for k in keys:
                col = table.column(k).combine_chunks()
                if n > 1:
                    diff = pc.not_equal(col.slice(1), col.slice(0, n - 1))
                    diff = pc.or_kleene(diff, pc.xor(pc.is_null(col.slice(1)), pc.is_null(col.slice(0, n - 1))))
                    change[1:] |= np.asarray(pc.fill_null(diff, False).to_numpy(zero_copy_only=False), dtype=bool)
            starts = np.flatnonzero(change).tolist() + [n]
            for lo, hi in zip(starts[:-1], starts[1:]):
                key = tuple(table.column(k)[lo].as_py() for k in keys)
                if key != current:
                    flush()
                    pending, current = [], key
                pending.append(table.slice(lo, hi - lo))
        flush()
        if done:
            arrays = [pa.array([d[j] for d in done], type=arrow_out.field(j).type) for j in range(len(keys) + 1)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_out = to_arrow_schema(out_schema)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(_write, out_schema)


def run_for_effect(df: DataFrame) -> None:
    """Run a plan whose work is its side effects (files written by tasks), keeping
    nothing: Spark's ``noop`` sink executes every task and returns no rows."""
    df.write.format("noop").mode("overwrite").save()


def write_named_files(named: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` (binary) to ``<root>/<relpath>``, from the executors.

    Spark's writers choose their own file names; this sink is for layouts that fix them
    (``result-<n>.json``). Rows are spread over tasks as they are; writing the same name
    again replaces the file, so a retried task is harmless. Rows without a path or content
    write nothing. Returns ``relpath, bytes``.
    """
    schema = T.StructType([T.StructField("relpath", T.StringType()), T.StructField("bytes", T.LongType())])
    base = made_folder(named.sparkSession, root)

    def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = arrow_filesystem(base)
        for batch in batches:
            rel = batch.column("relpath").to_pylist()
            data = batch.column("content").to_pylist()
            sizes = []
            for r, content in zip(rel, data):
                if r is None or content is None:  # nothing to write
                    sizes.append(0)
                    continue
                target = f"{base_path}/{r}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(content)
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays([pa.array(rel, pa.string()), pa.array(sizes, pa.int64())], schema=pa.schema([("relpath", pa.string()), ("bytes", pa.int64())]))

    return named.select("relpath", "content").mapInArrow(_write, schema)


def write_parquet_files(tables: DataFrame, root: str) -> DataFrame:
    """Write each row's array of structs ``rows`` as the Parquet file ``<root>/<name>.parquet``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            names = [f"{name}.parquet" for name in batch.column("name").to_pylist()]
            contents = []
            for rows in batch.column("rows"):
                sink = pa.BufferOutputStream()
                pq.write_table(pa.Table.from_struct_array(rows.values), sink)
                contents.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], names=["relpath", "content"])

    return write_named_files(tables.select("name", "rows").mapInArrow(encoded, "relpath string, content binary"), root)


def compact(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as few files; fails when ``path`` exists.

    Spark cuts the files by the bytes it has shuffled, about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    df.hint("rebalance").write.mode("errorifexists").parquet(path)


def _move(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Rename a file or folder; only a file can take the place of another, in one atomic step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    mode = hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    modes = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    modes[0] = mode
    _, old = _jvm_fs(spark, source)
    fs, new = _jvm_fs(spark, target)
    fs.mkdirs(new.getParent())
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(old, new, modes)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder`` that a reader sees."""
    fs, p = _jvm_fs(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return [n for n in names if n[0] not in "._"]


def publish_dataset(df: DataFrame, root: str, branch: str, name: str, prefix: str = "data_ingestion") -> str:
    """Make ``<root>/<branch>/<prefix>/<name>`` hold exactly the rows of ``df``; returns that folder.

    The rows are written aside first, so a job that fails leaves the published dataset as it
    was, and publishing again replaces it. A dataset of one file, such as a generation, is
    replaced by one atomic rename: readers get all old rows or all new ones. One of several
    files changes place as a folder and the old one is kept under ``_replaced``; a reader that
    starts between these two renames finds nothing there and has to try again. To publish large
    snapshots without that gap, give each a name of its own.
    """
    spark = df.sparkSession
    home = f"{root.rstrip('/')}/{branch}/{prefix}"
    target, run = f"{home}/{name}", uuid.uuid4().hex
    staged = f"{home}/_staging/{run}"
    compact(df, staged)
    files = data_files(spark, staged)
    if len(files) == 1:
        _move(spark, f"{staged}/{files[0]}", f"{staged}/{ONLY_FILE}")
    if len(files) == 1 and data_files(spark, target) in ([], [ONLY_FILE]):
        _move(spark, f"{staged}/{ONLY_FILE}", f"{target}/{ONLY_FILE}", replace=True)
        fs, emptied = _jvm_fs(spark, staged)
        fs.delete(emptied, True)
    else:
        if has_files(spark, target):
            _move(spark, target, f"{home}/_replaced/{run}/{name}")
        _move(spark, staged, target)
    return target


def land_once(rows: DataFrame, target: str, *partition_by: str) -> None:
    """Write ``rows`` as the folder ``target``, unless it is there already.

    The folder gets its name when it is whole, so readers never see a part of it and a
    repeated call changes nothing.
    """
    spark = rows.sparkSession
    if not has_files(spark, target):
        staged = f"{target.rsplit('/', 1)[0]}/_staging/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(staged)
        _move(spark, staged, target)


def publish_groups(rows: DataFrame, root: str, branch: str, name_col: str, prefix: str = "data_ingestion") -> DataFrame:
    """Publish one dataset per value of ``name_col`` at ``<root>/<branch>/<prefix>/<name>``, once.

    Each group is one bounded unit (a cache generation), written as one Parquet file by one
    task. The file, never a folder, moves to its final name when it is whole, which object
    stores can do as well.
    A dataset already published is left untouched, so replays publish nothing twice.
    Returns one row per group: the name and its row count.
    """
    base = made_folder(rows.sparkSession, f"{root.rstrip('/')}/{branch}/{prefix}")
    data_schema = rows.drop(name_col).schema
    out_schema = T.StructType([T.StructField(name_col, T.StringType()), T.StructField("row_count", T.LongType())])

    def _publish(whole: pa.Table) -> pa.Table:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        name = str(whole.column(name_col)[0].as_py())
        filesystem, base_path = arrow_filesystem(base)
        target = f"{base_path}/{name}/{ONLY_FILE}"
        if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
            table = whole.drop_columns([name_col]).cast(data_schema_arrow)
            tmp = f"{base_path}/_staging/{name}-{uuid.uuid4().hex}.parquet"
            filesystem.create_dir(f"{base_path}/_staging", recursive=True)
            pq.write_table(table, tmp, filesystem=filesystem)
            filesystem.create_dir(f"{base_path}/{name}", recursive=True)
            filesystem.move(tmp, target)
        return pa.table({name_col: [name], "row_count": [len(whole)]})

    from pyspark.sql.pandas.types import to_arrow_schema

    data_schema_arrow = to_arrow_schema(data_schema)
    return rows.groupBy(name_col).applyInArrow(_publish, out_schema)
