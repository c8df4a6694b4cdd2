-- Vehicle-trace device payloads relayed unchanged, without a key.
SELECT DISTINCT "offset", CAST(NULL AS BLOB) AS key, value, 'vehicle-trace-raw' AS topic
FROM device_payloads WHERE topic = 'edge/vehicle-trace'
