-- What share of the successful takings comes through each payment method?
SELECT payment_method, txn_count, revenue, percent_of(revenue, takings) AS pct_of_revenue
FROM (
    SELECT
        payment_method,
        count(*) AS txn_count,
        sum(payment_amount) AS revenue,
        sum(sum(payment_amount)) OVER () AS takings
    FROM payments
    WHERE payment_status = 'Success'
    GROUP BY payment_method
)
ORDER BY revenue DESC, payment_method
