-- Both vehicle topics in the envelope schema, each message once.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM telemetry_feed
WHERE topic IN ('drive-cycle', 'vehicle-trace')
