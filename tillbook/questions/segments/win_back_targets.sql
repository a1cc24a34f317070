-- Which 20 customers who have gone quiet used to spend the most?
SELECT customer_id, customer_name, city, state, recency, frequency, monetary, segment
FROM rfm_segments
WHERE segment IN ('At Risk', 'Can\'t Lose Them')
ORDER BY monetary DESC, customer_id
LIMIT 20
