-- The first control message in log time order whose JSON value is an integer divisible by 5.
SELECT "partition", "offset", decode(key) AS key, trim(decode(value)) AS value
FROM shop_feed
WHERE topic = 'ingest-control'
  AND regexp_matches(trim(decode(value)), '^-?(0|[1-9][0-9]*)$')
  AND CAST(trim(decode(value)) AS HUGEINT) % 5 = 0
ORDER BY "timestamp", topic, "partition", "offset"
LIMIT 1
