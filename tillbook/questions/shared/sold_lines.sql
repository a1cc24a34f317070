-- The lines of those orders, with their order's customer and month.
SELECT line.*, sale.customer_id, sale.year_month
FROM order_items AS line JOIN sales AS sale ON line.order_id = sale.order_id
