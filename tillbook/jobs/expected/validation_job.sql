WITH line_sums AS (
    SELECT order_id, coalesce(sum(revenue), 0) AS line_sum FROM order_items_enriched GROUP BY ALL
),
counts (check_name, violations) AS (
    UNPIVOT (
        SELECT
            count(*) - count(DISTINCT customer_id) AS unique_customers,
            count(*) FILTER ((age BETWEEN 13 AND 100) IS NOT TRUE) AS age
        FROM clean_customers
    ) ON COLUMNS(*)
    UNION ALL
    SELECT 'unique_products', count(*) - count(DISTINCT product_id) FROM clean_products
    UNION ALL
    UNPIVOT (
        SELECT
            count(*) - count(DISTINCT order_id) AS unique_orders,
            count(*) FILTER ((revenue >= 0) IS NOT TRUE) AS order_revenue,
            count(*) FILTER ((order_date BETWEEN '2020-01-01' AND '2030-01-01') IS NOT TRUE)
                AS order_date,
            count(*) FILTER (o.delivery_date < o.order_date) AS delivery_date,
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers))
                AS order_customer,
            count(*) FILTER (abs(revenue - line_sum) > 0.05) AS order_total
        FROM orders_enriched AS o LEFT JOIN line_sums USING (order_id)
    ) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (
        SELECT
            count(*) FILTER ((revenue >= 0) IS NOT TRUE) AS line_revenue,
            count(*) FILTER ((line.quantity > 0) IS NOT TRUE) AS quantity,
            count(*) FILTER (order_id NOT IN (SELECT order_id FROM orders_enriched)) AS line_order,
            count(*) FILTER (product_id NOT IN (SELECT product_id FROM clean_products))
                AS line_product,
            count(*) FILTER (
                (abs(revenue - line.quantity * unit_price * (1 - discount)) <= 0.05) IS NOT TRUE
            ) AS revenue_formula,
            count(*) FILTER ((abs(profit - revenue + cost) <= 0.05) IS NOT TRUE) AS profit_formula
        FROM order_items_enriched AS line
    ) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (
        SELECT
            count(*) - count(DISTINCT customer_id) AS unique_rfm,
            count(*) FILTER (NOT regexp_full_match(rfm_score, '[1-5][1-5][1-5]')) AS scores,
            count(*) FILTER (segment_order IS NULL) AS segment,
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customers))
                AS rfm_customer
        FROM rfm_segments LEFT JOIN rfm_job USING (segment)
    ) ON COLUMNS(*)
)
SELECT *, violations = 0 AS passed FROM counts
