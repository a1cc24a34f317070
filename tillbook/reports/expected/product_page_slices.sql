SELECT
    if(grouping(category) = 1, '(all)', coalesce(category, '(none)')) AS category,
    if(grouping(brand) = 1, '(all)', coalesce(brand, '(none)')) AS brand,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(profit), 0) / nullif(sum(revenue), 0) AS profit_margin
FROM sold_lines
GROUP BY CUBE (category, brand)
HAVING count(*) > 0
