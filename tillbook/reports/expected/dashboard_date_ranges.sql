WITH dated AS (
    SELECT order_id, customer_id, year_month, category, o.state, segment, line.revenue, line.profit
    FROM order_items_enriched AS line
    JOIN dated_sales AS o USING (order_id)
    JOIN rfm_segments USING (customer_id)
),
selected AS (
    SELECT 'all' AS name, * FROM dated
    UNION ALL
    SELECT 'high_value', * FROM dated WHERE segment IN ('Champions', 'Loyal Customers')
    UNION ALL
    SELECT 'campaign', *
    FROM dated
    WHERE segment IN ('Champions', 'Loyal Customers')
        AND category IN ('Wardrobe', 'Kitchen & Table')
        AND state IN ('Velmarra', 'North Quessia')
),
months AS (SELECT DISTINCT year_month FROM dated),
asked AS (
    SELECT
        unnest(['all', 'high_value', 'campaign']) AS selection,
        a.year_month AS from_month,
        b.year_month AS to_month
    FROM months AS a JOIN months AS b ON a.year_month <= b.year_month
),
summed AS (
    SELECT
        asked.*,
        coalesce(sum(revenue), 0)::DOUBLE AS revenue,
        coalesce(sum(profit), 0)::DOUBLE AS profit,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM asked LEFT JOIN selected ON name = selection AND year_month BETWEEN from_month AND to_month
    GROUP BY ALL
)
SELECT
    *,
    revenue / nullif(orders, 0) AS average_order_value,
    profit / nullif(revenue, 0) AS profit_margin
FROM summed
