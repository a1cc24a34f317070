-- Which product brings the most revenue in each category?
SELECT category, product_id, product_name, revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS place
    FROM product_sales
)
WHERE place = 1
ORDER BY revenue DESC, category
