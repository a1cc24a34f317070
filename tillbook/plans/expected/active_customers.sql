SELECT * FROM customer_features WHERE order_count > 0
