SELECT
    date_trunc('week', order_date)::DATE AS week_start,
    payment_method,
    count(*) AS total_transactions,
    count(*) FILTER (payment_status = 'Failed') AS failed_transactions,
    sum(if(payment_status = 'Failed', payment_amount, 0))::DOUBLE AS failed_amount,
    {percent(failed_transactions; total_transactions)} AS failed_rate_pct
FROM clean_payments JOIN clean_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
