SELECT
    payment_method,
    count(*) AS total_transactions,
    count(*) FILTER (payment_status = 'Success') AS successful_transactions,
    count(*) FILTER (payment_status = 'Failed') AS failed_transactions,
    sum(taken)::DOUBLE AS revenue,
    {percent(sum(taken); sum(sum(taken)) OVER ())} AS pct_of_revenue,
    {percent(failed_transactions; total_transactions)} AS failed_rate_pct
FROM (SELECT *, if(payment_status = 'Success', payment_amount, 0) AS taken FROM clean_payments)
GROUP BY payment_method
