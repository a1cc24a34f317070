WITH sums AS (
    SELECT
        category,
        sum(revenue) AS sales_sum,
        sum(profit) AS profit_sum,
        (SELECT sum(revenue) FROM sold_lines) AS overall
    FROM sold_lines
    GROUP BY category
)
SELECT
    category,
    sales_sum::DOUBLE AS revenue,
    profit_sum::DOUBLE AS profit,
    {percent(profit_sum; sales_sum)} AS profit_margin_pct,
    {percent(sales_sum; overall)} AS pct_of_total_revenue,
    if(sales_sum * 20 > overall AND profit_margin_pct < 30, 'Review Pricing', 'OK') AS pricing_flag
FROM sums
WHERE sales_sum > 0
