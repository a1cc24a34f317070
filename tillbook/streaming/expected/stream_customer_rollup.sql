SELECT customer_id, order_count, total_revenue, first_order_date, last_order_date
FROM active_customers
