-- Which order statuses are in use?
SELECT DISTINCT order_status FROM orders ORDER BY ALL
