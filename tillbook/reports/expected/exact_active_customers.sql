SELECT
    coalesce(year_month, '(all)') AS year_month,
    coalesce(place, '(all)') AS state,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, coalesce(state, '(none)') AS place FROM dated_sales)
GROUP BY CUBE (year_month, place)
HAVING count(*) > 0
