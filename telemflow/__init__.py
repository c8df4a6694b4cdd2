"""Spark jobs for vehicle-telemetry and shop-order message streams.

The package decodes broker messages (JSON, CSV and Avro, bare or registry-framed),
keeps running totals and word counts, cuts telemetry into count batches, stages and
compacts them into published Parquet datasets, and runs batch jobs over text, CSV and
image files. Every job is a DataFrame plan: sources return DataFrames, operators map
DataFrames to DataFrames, and sinks end them.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside UDFs, so executors run them
    without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
