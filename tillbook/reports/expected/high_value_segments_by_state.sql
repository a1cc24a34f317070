WITH best AS (SELECT * FROM rfm_segments WHERE segment IN ('Champions', 'Loyal Customers'))
SELECT
    'by_revenue' AS ranking,
    row_number() OVER (ORDER BY sum(monetary) DESC, state NULLS LAST, segment)::INT AS place,
    segment,
    state,
    count(*) AS customer_count,
    sum(monetary)::DOUBLE AS revenue
FROM best
GROUP BY segment, state
QUALIFY place <= 15
UNION ALL
SELECT
    'by_customers',
    row_number() OVER (ORDER BY count(*) DESC, state)::INT AS place,
    NULL,
    state,
    count(*),
    sum(monetary)::DOUBLE
FROM best
WHERE state IS NOT NULL
GROUP BY state
QUALIFY place <= 10
