SELECT
    row_number() OVER (
        ORDER BY sum(revenue) DESC NULLS LAST, category NULLS LAST, sub_category NULLS LAST
    )::INT AS place,
    category,
    sub_category,
    sum(revenue)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    sum(quantity)::BIGINT AS units_sold
FROM sold_lines
GROUP BY category, sub_category
QUALIFY place <= 15
