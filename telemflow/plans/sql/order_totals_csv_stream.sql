-- Total order amount per country and city over CSV order lines, amounts as exact cents.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), ',') AS f
    FROM shop_feed WHERE topic = 'orders-csv'
)
SELECT nullif(f[6], '') AS order_country_name, nullif(f[7], '') AS order_city_name,
       CAST(sum(TRY_CAST(TRY_CAST(nullif(f[4], '') AS DOUBLE) AS DECIMAL(18, 2))) AS DOUBLE) AS total_order_amount
FROM m
GROUP BY ALL
