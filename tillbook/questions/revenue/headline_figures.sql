-- What has the shop sold and earned in all?
SELECT
    sum(revenue) AS total_revenue,
    sum(profit) AS total_profit,
    count(*) AS total_orders,
    ratio_of(sum(revenue), count(*)) AS average_order_value,
    percent_of(sum(profit), sum(revenue)) AS profit_margin_pct
FROM sales
