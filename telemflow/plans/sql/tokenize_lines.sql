-- One row per single-space token of every line of every document text.
WITH l AS (
    SELECT doc_id,
           unnest(string_split(text, chr(10))) AS raw,
           unnest(range(len(string_split(text, chr(10))))) AS line_no
    FROM documents
), c AS (
    SELECT doc_id, line_no,
           CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line
    FROM l
)
SELECT CAST(doc_id AS BIGINT) AS doc_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(unnest(range(len(string_split(line, ' ')))) AS INTEGER) AS pos,
       unnest(string_split(line, ' ')) AS token
FROM c
