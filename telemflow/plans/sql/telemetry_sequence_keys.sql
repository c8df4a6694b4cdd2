-- 0-based rank of each distinct message by offset within its topic partition.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset"
    FROM telemetry_feed
    WHERE topic IN ('drive-cycle', 'vehicle-trace')
), s AS (
    SELECT topic, "partition", "offset",
           CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS BIGINT) AS seq
    FROM m
)
SELECT topic, "partition", "offset", seq, CAST(seq AS FLOAT) AS time_key FROM s
