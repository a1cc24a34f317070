SELECT
    coalesce(clv_tier, 'All') AS clv_tier,
    count(*) AS customers,
    sum(clv)::DOUBLE AS total_clv,
    {ratio(sum(clv); count(*))} AS avg_clv,
    median(clv::DECIMAL(20, 3))::DOUBLE AS median_clv
FROM customer_lifetime_value
GROUP BY ROLLUP (clv_tier)
HAVING count(*) > 0
