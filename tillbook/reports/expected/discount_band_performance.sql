WITH bands (discount_band, above, up_to) AS (
    VALUES
        ('0% (no discount)', -1, 0),
        ('1-10%', 0, 0.1),
        ('11-20%', 0.1, 0.2),
        ('21-30%', 0.2, 0.3),
        ('30%+', 0.3, 1)
)
SELECT
    discount_band,
    count(*) AS line_items,
    sum(revenue)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    {percent(sum(profit); sum(revenue))} AS profit_margin_pct
FROM sold_lines JOIN bands ON discount > above AND discount <= up_to
GROUP BY discount_band
