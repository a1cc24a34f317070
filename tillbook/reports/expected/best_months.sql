(
    SELECT 'revenue' AS metric, year_month, sales_sum::DOUBLE AS amount
    FROM month_sums
    ORDER BY sales_sum DESC, year_month
    LIMIT 1
)
UNION ALL
(
    SELECT 'profit', year_month, profit_sum::DOUBLE
    FROM month_sums
    ORDER BY profit_sum DESC, year_month
    LIMIT 1
)
