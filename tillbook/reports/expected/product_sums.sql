SELECT
    product_id,
    product_name,
    p.category,
    p.brand,
    sum(quantity)::BIGINT AS units,
    sum(revenue) AS sales_sum,
    sum(profit) AS profit_sum
FROM sold_lines JOIN clean_products AS p USING (product_id)
GROUP BY ALL
