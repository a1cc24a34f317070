-- Was an order delivered before it was placed?
SELECT order_id, order_date, delivery_date FROM orders WHERE delivery_date < order_date
