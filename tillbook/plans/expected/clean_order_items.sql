SELECT
    order_item_id,
    order_id,
    product_id,
    quantity,
    filled_price AS unit_price,
    least(greatest(coalesce(discount, 0), 0), 0.9)::DECIMAL(4, 2) AS discount
FROM possible_order_items
WHERE filled_price IS NOT NULL
    AND order_id IN (SELECT order_id FROM clean_orders)
    AND product_id IN (SELECT product_id FROM raw_products)
