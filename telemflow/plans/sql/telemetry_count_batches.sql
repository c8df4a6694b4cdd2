-- Batches of ten consecutive drive-cycle messages per partition; the tail is incomplete.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset" FROM telemetry_feed WHERE topic = 'drive-cycle'
), s AS (
    SELECT topic, "partition", "offset",
           CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS BIGINT) AS seq,
           count(*) OVER (PARTITION BY topic, "partition") AS n
    FROM m
)
SELECT topic, "partition", "offset", seq, seq // 10 AS batch_id, (seq // 10 + 1) * 10 <= n AS is_complete
FROM s
