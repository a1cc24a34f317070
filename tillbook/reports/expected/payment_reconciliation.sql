WITH charges AS (
    SELECT
        order_id,
        count(p.payment_id) AS payment_count,
        coalesce(sum(payment_amount), 0)::DECIMAL(18, 2) AS charged_amount,
        revenue AS order_revenue,
        (charged_amount - revenue)::DECIMAL(18, 2) AS difference
    FROM orders_enriched LEFT JOIN clean_payments AS p USING (order_id)
    GROUP BY order_id, revenue
)
SELECT
    order_id,
    if(payment_count = 0, 'no_payment', if(difference > 0, 'overcharged', 'undercharged'))
        AS finding,
    * EXCLUDE (order_id)
FROM charges
WHERE payment_count = 0 OR abs(difference) > 0.05
