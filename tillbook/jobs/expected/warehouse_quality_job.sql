-- Cleaning rules out findings of the seven other checks.
SELECT 'null_customer_name' AS check_name, customer_id AS record_id
FROM clean_customers
WHERE customer_name IS NULL
UNION ALL
SELECT 'null_city', customer_id FROM clean_customers WHERE city IS NULL
UNION ALL
SELECT 'bad_line_value', order_item_id FROM order_items_enriched WHERE revenue < 0
UNION ALL
SELECT 'price_not_above_cost', product_id FROM clean_products WHERE selling_price <= cost_price
