-- In which states do the two best segments spend the most?
SELECT segment, state, count(*) AS customer_count, sum(monetary) AS segment_state_revenue
FROM rfm_segments
WHERE segment IN ('Champions', 'Loyal Customers')
GROUP BY ALL
ORDER BY segment_state_revenue DESC, state NULLS LAST, segment
LIMIT 15
