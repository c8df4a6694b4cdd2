"""The schema registry table: schema id to Avro schema JSON.

The registry is metadata with one row per registered schema version; it does not grow
with the data. Jobs read it once, check its size, and carry the schemas they need into
their column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemflow.sources.tables import read_table

MAX_SCHEMAS = 10_000


def schemas_of(registry: DataFrame) -> dict[int, str]:
    """``{schema_id: schema JSON}`` from a registry table (``schema_id``, ``schema``)."""
    small = registry.select("schema_id", "schema").limit(MAX_SCHEMAS + 1).collect()
    if len(small) > MAX_SCHEMAS:
        raise ValueError(f"schema registry holds more than {MAX_SCHEMAS} schemas")
    return {int(r["schema_id"]): r["schema"] for r in small}


def load_registry(spark: SparkSession, data_dir: str, table: str = "schema_registry") -> dict[int, str]:
    return schemas_of(read_table(spark, data_dir, table))
