WITH totals AS (
    SELECT
        o.order_id,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(cost), 0)::DECIMAL(18, 2) AS cost,
        coalesce(sum(profit), 0)::DECIMAL(18, 2) AS profit,
        coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS discount_amount,
        coalesce(sum(quantity), 0)::BIGINT AS item_count,
        count(DISTINCT product_id) AS distinct_products
    FROM clean_orders AS o LEFT JOIN order_items_enriched USING (order_id)
    GROUP BY o.order_id
),
paid AS (
    SELECT order_id, payment_method, payment_status
    FROM clean_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id) = 1
)
SELECT
    o.*,
    totals.* EXCLUDE (order_id),
    CASE WHEN revenue > 0 THEN {ratio4(profit; revenue)} ELSE 0 END AS profit_margin,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month,
    strftime(order_date, '%b') AS order_month_name,
    week(order_date)::INT AS order_week,
    day(order_date)::INT AS order_day,
    dayname(order_date) AS day_of_week,
    strftime(order_date, '%Y-%m') AS year_month,
    (o.delivery_date - order_date)::INT AS delivery_days,
    payment_method,
    payment_status,
    shipping_method,
    shipping_cost,
    city,
    state,
    count(*) OVER (PARTITION BY customer_id) AS customer_order_count,
    row_number() OVER history AS customer_order_seq,
    count(*) OVER (PARTITION BY customer_id) > 1 AS is_repeat_customer,
    row_number() OVER history = 1 AS is_first_order
FROM clean_orders AS o
JOIN totals USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN clean_shipping USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
