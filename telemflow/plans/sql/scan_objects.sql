-- Objects whose path ends in '.png' (case-sensitive), with their base names and bytes.
SELECT path, regexp_extract(path, '[^/]*$') AS name, content
FROM image_files
WHERE suffix(path, '.png')
