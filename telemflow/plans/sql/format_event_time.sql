-- Broker timestamps as UTC text in the order and transaction layouts.
SELECT DISTINCT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS order_style,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H-%M-%S') AS transaction_style
FROM shop_feed
