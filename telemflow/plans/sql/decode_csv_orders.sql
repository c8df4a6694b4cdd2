-- CSV order lines split on commas; empty or ill-typed fields are null.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), ',') AS f, "timestamp"
    FROM shop_feed WHERE topic = 'orders-csv'
)
SELECT topic, "partition", "offset",
       TRY_CAST(nullif(f[1], '') AS INTEGER) AS order_id,
       nullif(f[2], '') AS order_product_name,
       nullif(f[3], '') AS order_card_type,
       TRY_CAST(nullif(f[4], '') AS DOUBLE) AS order_amount,
       nullif(f[5], '') AS order_datetime,
       nullif(f[6], '') AS order_country_name,
       nullif(f[7], '') AS order_city_name,
       nullif(f[8], '') AS order_ecommerce_website_name,
       "timestamp"
FROM m
