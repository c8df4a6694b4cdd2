-- Full files of ten drive-cycle messages per partition, numbered from 1, values in hex.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed WHERE topic = 'drive-cycle'
), s AS (
    SELECT topic, "partition", value,
           CAST(row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS BIGINT) AS seq,
           count(*) OVER (PARTITION BY topic, "partition") AS n
    FROM m
)
SELECT topic, "partition", seq // 10 + 1 AS file_no, CAST(seq % 10 AS INTEGER) AS pos, lower(hex(value)) AS value_hex
FROM s
WHERE (seq // 10 + 1) * 10 <= n
