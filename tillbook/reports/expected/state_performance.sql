SELECT
    state,
    count(DISTINCT customer_id) AS customers,
    count(*) AS orders,
    sum(revenue)::DOUBLE AS revenue,
    {ratio(sum(revenue); count(*))} AS avg_order_value,
    {ratio(sum(revenue); count(DISTINCT customer_id))} AS avg_revenue_per_customer,
    row_number() OVER (ORDER BY sum(revenue) DESC, state NULLS LAST)::INT AS revenue_place,
    row_number() OVER (ORDER BY customers DESC, state NULLS LAST)::INT AS customers_place
FROM sales
GROUP BY state
