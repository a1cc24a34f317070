WITH timed AS (
    SELECT
        s.shipping_method,
        delivery_days AS d,
        quantile_cont(delivery_days, [0.25, 0.5, 0.75]) OVER (PARTITION BY s.shipping_method) AS q
    FROM clean_shipping AS s JOIN orders_enriched USING (order_id)
    WHERE delivery_days IS NOT NULL
)
SELECT
    shipping_method,
    count(*) AS shipments,
    min(d) AS min_days,
    min(q[1]) AS q1_days,
    min(q[2]) AS median_days,
    min(q[3]) AS q3_days,
    max(d) AS max_days,
    min(d) FILTER (NOT outlier) AS lower_whisker,
    max(d) FILTER (NOT outlier) AS upper_whisker,
    count(*) FILTER (outlier) AS outliers
FROM (SELECT *, greatest(q[1] - d, d - q[3]) > 1.5 * (q[3] - q[1]) AS outlier FROM timed)
GROUP BY shipping_method
