-- How often does each payment method fail?
SELECT *, percent_of(failed_transactions, total_transactions) AS failed_rate_pct
FROM (
    SELECT
        payment_method,
        count(*) AS total_transactions,
        count_if(payment_status = 'Failed') AS failed_transactions
    FROM payments
    GROUP BY ALL
)
ORDER BY failed_rate_pct DESC, payment_method
