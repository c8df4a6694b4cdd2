"""Reading folders of very many small files, which tasks find and open."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from telemflow.plans import streams as S

KEYS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("batch_id", T.LongType())])


@pytest.fixture
def folder(tmp_path):
    """150 folders of one file each, one more file at another depth, and names to skip."""
    for i in range(150):
        place = tmp_path / f"topic=a%2Fb+c/batch_id={i}"
        place.mkdir(parents=True)
        pq.write_table(pa.table({"x": pa.array([i, i], pa.int32())}), place / "part-0.parquet")
        pq.write_table(pa.table({"x": pa.array([-1], pa.int32())}), place / ".part-0.parquet.tmp.parquet")
    late = tmp_path / "topic=__HIVE_DEFAULT_PARTITION__/batch_id=7/deeper"
    late.mkdir(parents=True)
    pq.write_table(pa.table({"y": ["only here"]}), late / "part-0.parquet")
    (tmp_path / "_staging").mkdir()
    pq.write_table(pa.table({"x": [-1]}), tmp_path / "_staging/part-0.parquet")
    (tmp_path / "notes.txt").write_text("no table")
    return str(tmp_path)


@pytest.mark.parametrize("job", [ S.telemetry_count_batches, S.count_batches_stream])
def test_staged_files_are_not_listed_on_the_driver(spark, odd, job):
    """Spark's readers would hold the status of every staged file there."""
    assert [f for f in job(spark, odd).inputFiles() if "/batch_id=" in f or "/result-" in f] == []
