-- Device payloads as UTF-8 text, null where the bytes are not UTF-8.
WITH m AS (SELECT DISTINCT topic, "offset", value, "timestamp" FROM device_payloads)
SELECT topic, "offset", try(decode(value)) AS value_text, try(decode(value)) IS NOT NULL AS is_utf8, "timestamp"
FROM m
