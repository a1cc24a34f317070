SELECT
    customer_id,
    (cutoff + 1 - max(order_date))::INT AS recency,
    count(*) AS frequency,
    sum(revenue)::DECIMAL(18, 2) AS monetary,
    (max(order_date) - min(order_date))::INT AS tenure_days,
    max(latest) <= cutoff AS churned,
    customer_id % 5 = 0 AS holdout
FROM (
    SELECT
        *,
        max(order_date) OVER () - 180 AS cutoff,
        max(order_date) OVER (PARTITION BY customer_id) AS latest
    FROM dated_sales
)
WHERE order_date <= cutoff
GROUP BY customer_id, cutoff
