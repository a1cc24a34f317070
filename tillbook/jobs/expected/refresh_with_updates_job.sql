SELECT
    customer_id,
    now.order_count,
    now.total_revenue,
    now.total_profit,
    scored.rfm_score,
    scored.segment,
    valued.clv,
    valued.clv_tier,
    once_scored.segment AS previous_segment,
    once_valued.clv_tier AS previous_clv_tier,
    (now.total_revenue - once.total_revenue)::DECIMAL(18, 2) AS revenue_change
FROM updated_customer_features AS now
JOIN customer_features AS once USING (customer_id)
LEFT JOIN updated_rfm_segments AS scored USING (customer_id)
LEFT JOIN updated_customer_lifetime_value AS valued USING (customer_id)
LEFT JOIN rfm_segments AS once_scored USING (customer_id)
LEFT JOIN customer_lifetime_value AS once_valued USING (customer_id)
WHERE now.order_count > 0 OR once.order_count > 0
