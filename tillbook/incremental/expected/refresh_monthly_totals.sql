WITH priced AS (
    SELECT
        order_id,
        round(quantity * filled_price * (1 - least(greatest(coalesce(discount, 0), 0), 0.9)), 2)
            AS sold,
        sold - quantity * cost_price AS gain
    FROM possible_order_items JOIN clean_products USING (product_id)
),
restated AS (
    SELECT
        strftime(order_date, '%Y-%m') AS year_month,
        sum(sold) AS sold,
        sum(gain) AS gain,
        count(DISTINCT order_id) AS placed
    FROM merge_order_updates LEFT JOIN priced USING (order_id)
    WHERE order_date IS NOT NULL AND order_status <> 'Cancelled'
    GROUP BY 1
)
SELECT
    year_month,
    coalesce(sold, 0)::DOUBLE AS revenue,
    coalesce(gain, 0)::DOUBLE AS profit,
    coalesce(placed, 0) AS orders,
    (coalesce(sold, 0) - coalesce(sales_sum, 0))::DOUBLE AS revenue_change,
    (coalesce(gain, 0) - coalesce(profit_sum, 0))::DOUBLE AS profit_change,
    coalesce(placed, 0) - coalesce(exported.orders, 0) AS orders_change
FROM restated FULL JOIN month_sums AS exported USING (year_month)
