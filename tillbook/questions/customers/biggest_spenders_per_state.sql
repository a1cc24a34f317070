-- Who are the three biggest spenders of each state, ties included?
WITH amounts AS (
    -- Equal amounts are counted first, so that no task has to rank all of a state's tied customers.
    SELECT
        state,
        total_revenue,
        count(*) AS spenders,
        row_number() OVER (PARTITION BY state ORDER BY total_revenue DESC) AS step
    FROM customer_sales
    GROUP BY state, total_revenue
),
highest AS (
    SELECT *, sum(spenders) OVER (PARTITION BY state ORDER BY step) - spenders AS ahead
    FROM amounts
    WHERE step <= 3
)
SELECT
    customer_id,
    customer_name,
    spender.state,
    spender.total_revenue AS lifetime_revenue,
    (ahead + 1)::INT AS rank_within_state
FROM customer_sales AS spender
JOIN highest ON spender.state <=> highest.state AND spender.total_revenue <=> highest.total_revenue
WHERE ahead < 3
ORDER BY state, rank_within_state, customer_id
