SELECT
    if(grouping(segment) = 1, '(all)', coalesce(segment, '(none)')) AS segment,
    if(grouping(clv_tier) = 1, '(all)', clv_tier) AS clv_tier,
    if(grouping(v.state) = 1, '(all)', coalesce(v.state, '(none)')) AS state,
    count(*) AS customers,
    sum(total_revenue)::DOUBLE AS revenue,
    sum(clv)::DOUBLE AS total_clv,
    avg(clv) AS average_clv
FROM customer_lifetime_value AS v LEFT JOIN rfm_segments USING (customer_id)
GROUP BY CUBE (segment, clv_tier, v.state)
HAVING count(*) > 0
