-- Does a line belong to an order that doesn't exist?
SELECT order_id FROM order_items LEFT ANTI JOIN orders USING (order_id)
