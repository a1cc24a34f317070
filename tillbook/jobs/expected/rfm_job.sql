SELECT
    segment,
    list_position(
        [
            'Champions', 'Loyal Customers', 'Potential Loyalists', 'New Customers',
            'At Risk', 'Can''t Lose Them', 'Hibernating', 'Lost'
        ],
        segment
    ) AS segment_order,
    count(*) AS customer_count,
    sum(monetary)::DOUBLE AS total_revenue,
    {ratio(sum(monetary); count(*))} AS avg_revenue,
    {ratio(sum(frequency); count(*))} AS avg_frequency,
    {ratio1(sum(recency); count(*))} AS avg_recency,
    {percent(count(*); sum(count(*)) OVER ())} AS pct_of_customers,
    {percent(sum(monetary); sum(sum(monetary)) OVER ())} AS pct_of_revenue
FROM rfm_segments
GROUP BY segment
