-- How many rows does each table have?
SELECT *
FROM (
    SELECT
        (SELECT count(*) FROM customers) AS customers,
        (SELECT count(*) FROM products) AS products,
        (SELECT count(*) FROM orders) AS orders,
        (SELECT count(*) FROM order_items) AS order_items,
        (SELECT count(*) FROM payments) AS payments,
        (SELECT count(*) FROM shipping) AS shipping,
        (SELECT count(*) FROM reviews) AS reviews
)
UNPIVOT (
    row_count FOR table_name
    IN (customers, products, orders, order_items, payments, shipping, reviews)
)
