WITH bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin
    FROM (
        SELECT clv_tier, min(clv) AS low, max(clv) AS high FROM customer_lifetime_value GROUP BY ALL
    )
)
SELECT
    clv_tier,
    bin,
    (low * 20 + (high - low) * (bin - 1)) / 20 AS lower_edge,
    (low * 20 + (high - low) * bin) / 20 AS upper_edge,
    count(*) FILTER (
        (clv - low) * 20 >= (high - low) * (bin - 1)
        AND ((clv - low) * 20 < (high - low) * bin OR bin = 20)
    ) AS customers
FROM bins JOIN customer_lifetime_value USING (clv_tier)
GROUP BY clv_tier, bin, low, high
