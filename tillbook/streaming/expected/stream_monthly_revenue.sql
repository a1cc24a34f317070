WITH priced AS (
    SELECT
        *,
        round(quantity * unit_price * (1 - least(greatest(coalesce(discount, 0), 0), 0.9)), 2)
            AS sold
    FROM raw_order_items JOIN clean_products USING (product_id) JOIN clean_orders USING (order_id)
    WHERE (quantity IS NULL OR quantity BETWEEN 1 AND 50)
        AND order_date IS NOT NULL
        AND order_status <> 'Cancelled'
)
SELECT
    strftime(order_date, '%Y-%m') AS year_month,
    category,
    count(*) AS line_items,
    count(*) - count(unit_price) AS unpriced_lines,
    coalesce(sum(sold), 0)::DOUBLE AS revenue,
    coalesce(sum(sold - quantity * cost_price), 0)::DOUBLE AS profit
FROM priced
GROUP BY 1, 2
