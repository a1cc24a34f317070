SELECT
    segment,
    row_number() OVER (PARTITION BY segment ORDER BY clv DESC, customer_id)::INT AS place,
    customer_id,
    customer_name,
    state,
    clv,
    clv_tier
FROM (
    SELECT v.*, segment FROM customer_lifetime_value AS v JOIN rfm_segments USING (customer_id)
    UNION ALL SELECT *, 'All' FROM customer_lifetime_value
)
QUALIFY place <= 20
