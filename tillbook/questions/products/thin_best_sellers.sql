-- Which of the 20 best sellers make a lower margin than the average product?
WITH best_sellers AS (
    SELECT *, (SELECT avg(margin) FROM product_sales) AS typical
    FROM product_sales
    ORDER BY revenue DESC, product_id
    LIMIT 20
)
SELECT
    product_id,
    product_name,
    category,
    revenue,
    profit_margin_pct AS margin_pct,
    (round(typical, 4) * 100)::DOUBLE AS overall_avg_margin_pct
FROM best_sellers
WHERE margin < typical
ORDER BY revenue DESC, product_id
