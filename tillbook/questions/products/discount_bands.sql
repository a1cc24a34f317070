-- What do lines earn at each depth of discount?
SELECT *, percent_of(profit, revenue) AS profit_margin_pct
FROM (
    SELECT
        CASE
            WHEN discount = 0 THEN '0% (no discount)'
            WHEN discount <= 0.10 THEN '1-10%'
            WHEN discount <= 0.20 THEN '11-20%'
            WHEN discount <= 0.30 THEN '21-30%'
            ELSE '30%+'
        END AS discount_band,
        count(*) AS line_items,
        sum(revenue) AS revenue,
        sum(profit) AS profit
    FROM sold_lines
    GROUP BY ALL
)
ORDER BY discount_band
