WITH monthly AS (
    SELECT
        customer_id,
        segment,
        strftime(cutoff, '%Y-%m') AS month,
        row_number() OVER (PARTITION BY customer_id ORDER BY cutoff)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY cutoff) AS stay
    FROM segments_as_of
    WHERE cutoff IN (SELECT last_day(order_date) FROM dated_sales)
)
SELECT
    customer_id,
    min(month) AS valid_from,
    lead(min(month)) OVER in_time AS valid_to,
    segment,
    lag(segment) OVER in_time AS previous_segment,
    count(*)::INT AS snapshots
FROM monthly
GROUP BY customer_id, segment, stay
WINDOW in_time AS (PARTITION BY customer_id ORDER BY min(month))
