-- Card-transaction JSON decoded; the event time read as UTC from 'yyyy-MM-dd HH-mm-ss'.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v, "timestamp"
    FROM shop_feed WHERE topic = 'transactions'
), j AS (
    SELECT topic, "partition", "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o, "timestamp"
    FROM m
)
SELECT topic, "partition", "offset",
       json_extract_string(o, '$.transaction_id') AS transaction_id,
       json_extract_string(o, '$.transaction_card_type') AS transaction_card_type,
       CASE WHEN json_type(o, '$.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(o, '$.transaction_amount') AS DOUBLE) END AS transaction_amount,
       timezone('UTC', try_strptime(json_extract_string(o, '$.transaction_datetime'), '%Y-%m-%d %H-%M-%S')) AS event_time,
       "timestamp"
FROM j
