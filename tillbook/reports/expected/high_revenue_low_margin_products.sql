WITH margins AS (
    SELECT
        *,
        profit_sum / nullif(sales_sum, 0) AS margin,
        avg(profit_sum / nullif(sales_sum, 0)) OVER () AS average,
        row_number() OVER (ORDER BY sales_sum DESC NULLS LAST, product_id) AS place
    FROM product_sums
)
SELECT
    product_id,
    product_name,
    category,
    sales_sum::DOUBLE AS revenue,
    {percent(profit_sum; sales_sum)} AS margin_pct,
    round(average * 100, 2) AS overall_avg_margin_pct
FROM margins
WHERE place <= 20 AND margin < average
