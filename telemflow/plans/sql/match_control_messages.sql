-- Control messages whose JSON value is an integer divisible by 5.
WITH m AS (
    SELECT DISTINCT "partition", "offset", decode(key) AS k, trim(decode(value)) AS v
    FROM shop_feed WHERE topic = 'ingest-control'
)
SELECT "partition", "offset", k AS key, v AS value, ' Got the following message: ' || v AS result
FROM m
WHERE regexp_matches(v, '^-?(0|[1-9][0-9]*)$') AND CAST(v AS HUGEINT) % 5 = 0
