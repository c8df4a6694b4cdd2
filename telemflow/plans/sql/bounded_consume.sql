-- The first 1000 distinct telemetry messages by (offset, topic, partition).
SELECT topic, "partition", "offset", key, value, "timestamp"
FROM (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM telemetry_feed)
ORDER BY "offset", topic, "partition"
LIMIT 1000
