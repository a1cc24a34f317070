WITH cutoffs AS (
    SELECT last_day(order_date) AS cutoff FROM dated_sales
    UNION
    SELECT max(order_date) - 365 FROM dated_sales
),
ranked AS (
    SELECT
        cutoff,
        customer_id,
        max(max(order_date)) OVER same_day - max(order_date) + 1 AS recency,
        greatest(count(*) OVER same_day - 1, 1) AS steps,
        row_number() OVER (same_day ORDER BY count(*), customer_id) - 1 AS f_step,
        row_number() OVER (same_day ORDER BY sum(revenue), customer_id) - 1 AS m_step
    FROM cutoffs JOIN dated_sales ON order_date <= cutoff
    GROUP BY cutoff, customer_id
    WINDOW same_day AS (PARTITION BY cutoff)
),
quintiles AS (
    SELECT cutoff, quantile_cont(recency::DECIMAL(18, 4), [0.2, 0.4, 0.6, 0.8]) AS cuts
    FROM ranked
    GROUP BY cutoff
)
SELECT
    cutoff,
    customer_id,
    5 - len(list_filter(cuts, lambda cut: round(cut, 1) < recency)) AS r,
    greatest(1, (5 * f_step + steps - 1) // steps) AS f,
    greatest(1, (5 * m_step + steps - 1) // steps) AS m,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN r >= 2 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
        WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
        WHEN r >= 4 AND f = 1 THEN 'New Customers'
        WHEN r = 1 AND least(f, m) >= 4 THEN 'Can''t Lose Them'
        WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
        WHEN greatest(r, f, m) = 1 THEN 'Lost'
        ELSE 'Hibernating'
    END AS segment
FROM ranked JOIN quintiles USING (cutoff)
