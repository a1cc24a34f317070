WITH trims AS (
    SELECT
        *,
        round(quantile_cont(total_revenue::DECIMAL(24, 6), 0.98) OVER (), 4) AS revenue_trim,
        round(quantile_cont(clv::DECIMAL(24, 6), 0.95) OVER (), 4) AS clv_trim
    FROM customer_lifetime_value
),
amounts AS (
    SELECT 'total_revenue' AS metric, total_revenue AS amount, revenue_trim AS cap FROM trims
    UNION ALL SELECT 'clv', least(clv, clv_trim), clv_trim FROM trims
),
bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin
    FROM (SELECT metric, cap, min(amount) AS low, max(amount) AS high FROM amounts GROUP BY ALL)
)
SELECT
    metric,
    bin,
    (low * 50 + (high - low) * (bin - 1)) / 50 AS lower_edge,
    (low * 50 + (high - low) * bin) / 50 AS upper_edge,
    count(*) FILTER (
        (amount - low) * 50 >= (high - low) * (bin - 1)
        AND ((amount - low) * 50 < (high - low) * bin OR bin = 50)
    ) AS customers,
    cap::DOUBLE AS trim_value
FROM bins JOIN amounts USING (metric, cap)
GROUP BY metric, bin, low, high, cap
