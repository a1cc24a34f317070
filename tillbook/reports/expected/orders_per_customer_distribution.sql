SELECT order_count, count(*) AS customers
FROM active_customers
GROUP BY order_count
ORDER BY order_count
LIMIT 10
