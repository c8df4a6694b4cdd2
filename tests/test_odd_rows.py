"""Jobs over the tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from telemflow.plans import queries as Q

from compare import diff, duck

SQL_CHECKED = [
    "order_totals_json_stream", "decode_csv_orders", "telemetry_count_batches", "cache_generations",
    "bounded_consume", "row_slice", "round_amounts", "tokenize_lines", "split_location",
    "decode_transactions", "match_control_messages", "first_match", "payload_as_text",
    "decode_json_orders",
]


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_all_formats_equal_the_sum_of_each_format(spark, odd):
    from telemflow.plans import streams as S

    total = {(r[0], r[1]): r[2] for r in Q.order_totals_all_formats(spark, odd).collect()}
    parts = {}
    for fn in (S.order_totals_json_stream, S.order_totals_csv_stream, S.order_totals_avro_stream):
        for r in fn(spark, odd).collect():
            if r[2] is not None:
                parts[(r[0], r[1])] = round((parts.get((r[0], r[1])) or 0.0) + r[2], 2)
            else:
                parts.setdefault((r[0], r[1]), None)
    assert set(total) == set(parts)
    for k, v in total.items():
        assert (v is None and parts[k] is None) or abs(v - parts[k]) < 1e-6
