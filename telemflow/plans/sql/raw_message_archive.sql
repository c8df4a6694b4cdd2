-- Every JSON order message once: its value text and broker timestamp.
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value, "timestamp"
FROM shop_feed WHERE topic = 'orders-json'
