SELECT *, r_score + f_score + m_score AS rfm_sum
FROM (
    SELECT
        * REPLACE (recency - 1 AS recency),
        (6 - ntile(5) OVER (ORDER BY recency, customer_id))::INT AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
        ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score
    FROM rfm_measures
)
ORDER BY rfm_sum DESC, customer_id
LIMIT 20
