-- Occurrences of every single-space token over all lines of all document texts.
WITH l AS (
    SELECT unnest(string_split(text, chr(10))) AS raw FROM documents
), c AS (
    SELECT CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line FROM l
)
SELECT word, CAST(count(*) AS BIGINT) AS "count"
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM c)
GROUP BY word
