-- What share of revenue do the two best segments bring?
SELECT percent_of(coalesce(best, 0), everyone) AS pct_revenue_from_top_2_segments
FROM (
    SELECT
        sum(monetary) FILTER (WHERE segment IN ('Champions', 'Loyal Customers')) AS best,
        sum(monetary) AS everyone
    FROM rfm_segments
)
