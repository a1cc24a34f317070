-- How has revenue added up, and what is its mean over the last three months with sales?
SELECT * EXCEPT (recent, months), ratio_of(recent, months) AS rolling_3mo_avg_revenue
FROM (
    SELECT
        year_month,
        revenue AS monthly_revenue,
        sum(revenue) OVER (ORDER BY year_month) AS running_revenue,
        sum(revenue) OVER last_three AS recent,
        count(*) OVER last_three AS months
    FROM monthly_sales
    WINDOW last_three AS (ORDER BY year_month ROWS 2 PRECEDING)
)
ORDER BY year_month
