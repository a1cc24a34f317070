WITH states AS (
    SELECT
        state,
        count(*) AS orders,
        count(delivery_days) AS delivered_orders,
        sum(delivery_days) AS waited,
        sum(sum(delivery_days)) OVER () AS all_waited,
        sum(count(delivery_days)) OVER () AS all_delivered,
        avg(count(*)) OVER () AS typical_orders
    FROM sales
    GROUP BY state
)
SELECT
    state,
    orders,
    delivered_orders,
    {ratio(waited; delivered_orders)} AS avg_delivery_days,
    {ratio(all_waited; all_delivered)} AS overall_avg_delivery_days,
    (orders > typical_orders AND waited * all_delivered > all_waited * delivered_orders) IS TRUE
        AS needs_capacity
FROM states
