-- Was an order placed by a customer who doesn't exist?
SELECT order_id, customer_id FROM orders LEFT ANTI JOIN customers USING (customer_id)
