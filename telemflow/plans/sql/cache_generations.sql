-- Complete batches of ten, grouped five to a cache generation numbered from 1.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset" FROM telemetry_feed WHERE topic = 'drive-cycle'
), s AS (
    SELECT topic, "partition", "offset",
           CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS BIGINT) AS seq,
           count(*) OVER (PARTITION BY topic, "partition") AS n
    FROM m
), b AS (
    SELECT topic, "partition", "offset", seq // 10 AS batch_id, seq // 10 // 5 + 1 AS generation
    FROM s
    WHERE (seq // 10 + 1) * 10 <= n
)
SELECT topic, "partition", "offset", batch_id, generation,
       printf('%s/%d/cache-%d/result-%d.parquet', topic, "partition", generation, batch_id) AS path
FROM b
