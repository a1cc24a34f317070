-- Does a line have no units, or negative revenue?
SELECT order_item_id, quantity, unit_price, discount, revenue
FROM order_items
WHERE quantity < 1 OR revenue < 0
