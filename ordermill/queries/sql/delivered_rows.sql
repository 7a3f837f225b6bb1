-- The history and the feed as one table.
SELECT 'history' AS origin, * FROM raw_orders
UNION ALL
SELECT DISTINCT 'feed' AS origin, * FROM order_feed
