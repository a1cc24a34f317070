-- One row per product sold. Lines are summed before they meet the catalogue.
WITH totals AS (
    SELECT product_id, sum(quantity) AS units, sum(revenue) AS revenue, sum(profit) AS profit
    FROM sold_lines
    GROUP BY ALL
)
SELECT
    product_id,
    product_name,
    category,
    sub_category,
    units,
    revenue,
    profit,
    try_divide(profit::DECIMAL(22, 2), revenue::DECIMAL(22, 2)) AS margin,
    percent_of(profit, revenue) AS profit_margin_pct
FROM totals JOIN products USING (product_id)
