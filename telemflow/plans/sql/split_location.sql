-- 'city,country' texts of JSON orders split back into city and country.
WITH m AS (
    SELECT DISTINCT "partition", "offset", decode(value) AS v
    FROM shop_feed WHERE topic = 'orders-json'
), j AS (
    SELECT "partition", "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), l AS (
    SELECT "partition", "offset",
           json_extract_string(o, '$.order_city_name') || ',' || json_extract_string(o, '$.order_country_name') AS location
    FROM j
)
SELECT "partition", "offset", location,
       string_split(location, ',')[1] AS city,
       CASE WHEN len(string_split(location, ',')) >= 2 THEN string_split(location, ',')[2] END AS country
FROM l
