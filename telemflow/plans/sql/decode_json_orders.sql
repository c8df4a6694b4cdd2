-- JSON order messages decoded to the eight order fields as text beside the broker timestamp.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v, "timestamp"
    FROM shop_feed WHERE topic = 'orders-json'
), j AS (
    SELECT topic, "partition", "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o, "timestamp"
    FROM m
)
SELECT topic, "partition", "offset",
       json_extract_string(o, '$.order_id') AS order_id,
       json_extract_string(o, '$.order_product_name') AS order_product_name,
       json_extract_string(o, '$.order_card_type') AS order_card_type,
       json_extract_string(o, '$.order_amount') AS order_amount,
       json_extract_string(o, '$.order_datetime') AS order_datetime,
       json_extract_string(o, '$.order_country_name') AS order_country_name,
       json_extract_string(o, '$.order_city_name') AS order_city_name,
       json_extract_string(o, '$.order_ecommerce_website_name') AS order_ecommerce_website_name,
       "timestamp"
FROM j
