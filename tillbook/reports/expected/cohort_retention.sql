WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort
    FROM clean_customers
    WHERE signup_date IS NOT NULL
),
grid AS (
    SELECT
        cohort,
        cohort_size,
        unnest(range(date_diff('month', cohort, (SELECT max(order_date) FROM dated_sales)) + 1))
            AS month_offset
    FROM (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort)
),
visits AS (
    SELECT customer_id, cohort, date_diff('month', cohort, order_date) AS month_offset
    FROM dated_sales JOIN members USING (customer_id)
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    month_offset::INT AS month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    {percent(count(DISTINCT customer_id); cohort_size)} AS retention_pct
FROM grid LEFT JOIN visits USING (cohort, month_offset)
GROUP BY cohort, month_offset, cohort_size
