WITH labelled AS (
    SELECT
        coalesce(year_month, '(none)') AS m,
        coalesce(category, '(none)') AS c,
        coalesce(o.state, '(none)') AS s,
        coalesce(segment, '(none)') AS g,
        coalesce(line.revenue, 0) AS sold,
        coalesce(line.profit, 0) AS gain,
        order_id,
        customer_id
    FROM sold_lines AS line
    JOIN orders_enriched AS o USING (order_id)
    LEFT JOIN rfm_segments USING (customer_id)
)
SELECT
    coalesce(m, '(all)') AS year_month,
    coalesce(c, '(all)') AS category,
    coalesce(s, '(all)') AS state,
    coalesce(g, '(all)') AS segment,
    sum(sold)::DOUBLE AS revenue,
    sum(gain)::DOUBLE AS profit,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    revenue / orders AS average_order_value,
    profit / nullif(revenue, 0) AS profit_margin
FROM labelled
GROUP BY CUBE (m, c, s, g)
HAVING count(*) > 0
