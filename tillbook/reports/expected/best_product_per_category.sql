SELECT category, product_id, product_name, sales_sum::DOUBLE AS revenue
FROM product_sums
QUALIFY row_number() OVER (PARTITION BY category ORDER BY sales_sum DESC NULLS LAST, product_id) = 1
