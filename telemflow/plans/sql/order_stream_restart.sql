-- Total order amount per country and city over JSON order messages, amounts as exact cents.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM shop_feed WHERE topic = 'orders-json'
), j AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
)
SELECT json_extract_string(o, '$.order_country_name') AS order_country_name,
       json_extract_string(o, '$.order_city_name') AS order_city_name,
       CAST(sum(TRY_CAST(json_extract_string(o, '$.order_amount') AS DECIMAL(18, 2))) AS DOUBLE) AS total_order_amount
FROM j
GROUP BY ALL
