-- How large is each segment, and how does its average customer behave?
SELECT * EXCEPT (everyone), percent_of(customer_count, everyone) AS pct_of_customers
FROM (
    SELECT *, sum(customer_count) OVER () AS everyone
    FROM (
        SELECT
            segment,
            count(*) AS customer_count,
            sum(monetary) AS total_revenue,
            ratio_of(sum(monetary), count(*)) AS avg_revenue,
            ratio_of(sum(frequency), count(*)) AS avg_frequency,
            round(sum(recency)::DECIMAL(20) / count(*), 1)::DOUBLE AS avg_recency
        FROM rfm_segments
        GROUP BY segment
    )
)
ORDER BY total_revenue DESC, segment
