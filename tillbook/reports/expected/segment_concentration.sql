SELECT
    {percent(count(*) FILTER (best); count(*))} AS champions_pct_customers,
    {percent(sum(if(best, monetary, 0)); sum(monetary))} AS champions_pct_revenue,
    {percent(count(*) FILTER (best OR loyal); count(*))} AS top2_pct_customers,
    {percent(sum(if(best OR loyal, monetary, 0)); sum(monetary))} AS top2_pct_revenue
FROM (
    SELECT *, segment = 'Champions' AS best, segment = 'Loyal Customers' AS loyal FROM rfm_segments
)
