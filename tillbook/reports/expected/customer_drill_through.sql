SELECT
    customer_id,
    v.customer_name,
    v.city,
    v.state,
    segment,
    rfm_score,
    recency,
    order_count,
    total_revenue,
    ['Under 5K', '5K-20K', '20K-50K', '50K-150K', '150K+'][
        1 + len(list_filter([5000, 20000, 50000, 150000], lambda edge: edge <= total_revenue))
    ] AS revenue_bucket,
    clv,
    clv_tier
FROM customer_lifetime_value AS v LEFT JOIN rfm_segments USING (customer_id)
