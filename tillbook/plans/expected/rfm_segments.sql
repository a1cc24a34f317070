SELECT
    customer_id,
    customer_name,
    city,
    state,
    s.* EXCLUDE (customer_id),
    CASE
        WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
        WHEN r_score >= 2 AND f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
        WHEN r_score >= 4 AND f_score IN (2, 3) THEN 'Potential Loyalists'
        WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
        WHEN r_score = 1 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose Them'
        WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
        WHEN rfm_score = '111' THEN 'Lost'
        ELSE 'Hibernating'
    END AS segment,
    CASE segment
        WHEN 'Champions' THEN 'Ordered lately, order often and are among the biggest spenders.'
        WHEN 'Loyal Customers' THEN 'Keep coming back and spend a solid amount.'
        WHEN 'Potential Loyalists' THEN 'Ordered lately and are on their way to a habit.'
        WHEN 'New Customers' THEN 'Ordered lately, with hardly any history yet.'
        WHEN 'At Risk' THEN 'Were good customers, but have been quiet for a while.'
        WHEN 'Can''t Lose Them' THEN 'Were among the very best, and have been away the longest.'
        WHEN 'Hibernating' THEN 'Show little or uneven activity; worth a low-cost nudge.'
        WHEN 'Lost' THEN 'Rank lowest on recency, frequency and spend alike.'
    END AS segment_description
FROM rfm_scores AS s JOIN clean_customers USING (customer_id)
