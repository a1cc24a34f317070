WITH cells (column_name, label) AS (
    SELECT 'order_status', order_status FROM clean_orders
    UNION ALL SELECT 'payment_method', payment_method FROM clean_payments
    UNION ALL SELECT 'shipping_method', shipping_method FROM clean_shipping
    UNION ALL SELECT 'category', category FROM clean_products
    UNION ALL SELECT 'rating', rating::VARCHAR FROM clean_reviews
)
SELECT
    column_name,
    label,
    count(*) AS row_count,
    {percent(count(*); sum(count(*)) OVER (PARTITION BY column_name))} AS pct_of_rows,
    CASE WHEN column_name = 'rating' THEN
        (SELECT {ratio(sum(rating); count(rating))} FROM clean_reviews)
    END AS avg_rating
FROM cells
GROUP BY column_name, label
