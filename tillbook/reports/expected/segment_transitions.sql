WITH earlier AS (
    SELECT
        customer_id,
        max(max(order_date)) OVER () - max(order_date) + 1 AS recency,
        greatest(count(*) OVER () - 1, 1) AS steps,
        row_number() OVER (ORDER BY count(*), customer_id) - 1 AS f_step,
        row_number() OVER (ORDER BY sum(revenue), customer_id) - 1 AS m_step
    FROM sales
    WHERE order_date < (SELECT date_trunc('month', max(order_date)) FROM sales)
    GROUP BY customer_id
),
scored AS (
    SELECT
        customer_id,
        5 - len(list_filter(cuts, lambda cut: round(cut, 1) < recency)) AS r,
        greatest(1, (5 * f_step + steps - 1) // steps) AS f,
        greatest(1, (5 * m_step + steps - 1) // steps) AS m
    FROM (
        SELECT *, quantile_cont(recency::DECIMAL(18, 4), [0.2, 0.4, 0.6, 0.8]) OVER () AS cuts
        FROM earlier
    )
),
moves AS (
    SELECT
        CASE
            WHEN r IS NULL THEN 'None'
            WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN r >= 2 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
            WHEN r >= 4 AND f = 1 THEN 'New Customers'
            WHEN r = 1 AND least(f, m) >= 4 THEN 'Can''t Lose Them'
            WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
            WHEN greatest(r, f, m) = 1 THEN 'Lost'
            ELSE 'Hibernating'
        END AS from_segment,
        segment AS to_segment,
        count(*) AS customers
    FROM rfm_segments LEFT JOIN scored USING (customer_id)
    GROUP BY 1, 2
)
SELECT
    *, {percent(customers; sum(customers) OVER (PARTITION BY from_segment))} AS transition_rate_pct
FROM moves
