SELECT customer_id, customer_name, email, order_id, order_date, delivery_date, revenue
FROM sales JOIN customer_features USING (customer_id)
WHERE order_count = 1 AND order_status = 'Delivered'
