WITH margins AS (SELECT *, {percent(profit_sum; sales_sum)} AS margin FROM product_sums),
entries AS (
    SELECT 'revenue' AS board, sales_sum::DOUBLE AS merit, * FROM margins
    UNION ALL SELECT 'units', units, * FROM margins
    UNION ALL SELECT 'best_margin', margin, * FROM margins WHERE units >= 20
    UNION ALL SELECT 'worst_margin', -margin, * FROM margins WHERE units >= 10
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY merit DESC, product_id)::INT AS place,
    rank() OVER (PARTITION BY board ORDER BY merit DESC)::INT AS shared_rank,
    product_id,
    product_name,
    category,
    units AS units_sold,
    sales_sum::DOUBLE AS total_revenue,
    profit_sum::DOUBLE AS total_profit,
    margin AS profit_margin_pct
FROM entries
WHERE merit IS NOT NULL
QUALIFY place <= 10
