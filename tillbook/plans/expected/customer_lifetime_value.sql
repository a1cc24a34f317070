WITH valued AS (
    SELECT
        customer_id,
        customer_name,
        city,
        state,
        order_count,
        total_revenue,
        average_order_value,
        customer_tenure_days,
        CASE
            WHEN customer_tenure_days <= 720 THEN {cents(average_order_value * order_count * 3; 2)}
            ELSE {cents(average_order_value * order_count * 1080; customer_tenure_days)}
        END AS clv
    FROM active_customers
),
ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY clv, customer_id) - 1 AS step,
        greatest(count(*) OVER () - 1, 1) AS steps
    FROM valued
)
SELECT
    * EXCLUDE (step, steps),
    ['Low', 'Medium', 'High', 'Top'][greatest(1, (4 * step + steps - 1) // steps)] AS clv_tier
FROM ranked
