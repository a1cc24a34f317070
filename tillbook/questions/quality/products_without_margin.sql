-- Is a product listed at no more than it costs?
SELECT product_id, product_name, cost_price, selling_price
FROM products
WHERE selling_price <= cost_price
