-- Object keys with the epoch-millisecond timestamp before their last extension.
WITH o AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS k, CAST(epoch_us(modificationTime) // 1000 AS VARCHAR) AS ms
    FROM image_files
)
SELECT path,
       CASE WHEN instr(k, '.') > 0
            THEN regexp_replace(k, '\.[^.]*$', '') || '-' || ms || regexp_extract(k, '(\.[^.]*)$', 1)
            ELSE k || '-' || ms END AS name
FROM o
