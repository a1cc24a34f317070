SELECT
    product_id,
    category,
    count(*) AS line_items,
    count(*) FILTER (deep) AS deep_lines,
    {percent(count(*) FILTER (deep); count(*))} AS deep_line_pct,
    coalesce(sum(discount_amount) FILTER (deep), 0)::DOUBLE AS deep_discount_amount,
    {percent(sum(gain) FILTER (deep); sum(revenue) FILTER (deep))} AS deep_margin_pct,
    {percent(sum(gain) FILTER (NOT deep); sum(revenue) FILTER (NOT deep))} AS other_margin_pct
FROM (SELECT *, discount >= 0.2 AS deep, coalesce(profit, 0) AS gain FROM sold_lines)
GROUP BY product_id, category
HAVING deep_lines > 0
