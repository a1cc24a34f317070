WITH months AS (SELECT *, (year_month || '-01')::DATE AS first_day FROM month_sums)
SELECT
    this.year_month,
    this.sales_sum::DOUBLE AS revenue,
    m.sales_sum::DOUBLE AS prior_month_revenue,
    y.sales_sum::DOUBLE AS prior_year_revenue,
    (this.sales_sum - m.sales_sum) / nullif(m.sales_sum, 0) AS revenue_mom,
    (this.sales_sum - y.sales_sum) / nullif(y.sales_sum, 0) AS revenue_yoy
FROM months AS this
LEFT JOIN months AS m ON m.first_day + INTERVAL 1 MONTH = this.first_day
LEFT JOIN months AS y ON y.first_day + INTERVAL 1 YEAR = this.first_day
