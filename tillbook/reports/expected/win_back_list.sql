WITH last_orders AS (
    SELECT customer_id, order_id
    FROM dated_sales
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
),
largest_lines AS (
    SELECT order_id, category
    FROM order_items_enriched
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revenue DESC NULLS LAST, order_item_id
    ) = 1
)
SELECT
    customer_id,
    customer_name,
    city,
    state,
    recency,
    frequency,
    monetary,
    segment,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority,
    category AS last_category,
    (sum(monetary) OVER ())::DOUBLE AS revenue_at_stake
FROM rfm_segments JOIN last_orders USING (customer_id) LEFT JOIN largest_lines USING (order_id)
WHERE segment IN ('At Risk', 'Can''t Lose Them')
