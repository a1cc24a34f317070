WITH capped AS (
    SELECT
        cap_pct,
        category,
        discount > cap AS affected,
        if(affected, round(quantity * unit_price::DECIMAL(24, 2) * (1 - cap), 2) - revenue, NULL)
            AS gain,
        if(affected, profit, NULL) AS earned
    FROM sold_lines, (VALUES (10, 0.10), (15, 0.15)) AS caps (cap_pct, cap)
)
SELECT
    cap_pct,
    category,
    count(*) AS line_items,
    count(*) FILTER (affected) AS affected_lines,
    coalesce(sum(gain), 0)::DOUBLE AS recovered_revenue,
    coalesce(sum(earned), 0)::DOUBLE AS current_profit,
    coalesce(sum(earned + gain), 0)::DOUBLE AS capped_profit,
    if(capped_profit > 0, (sum(earned + gain) - sum(earned))::DOUBLE / capped_profit, NULL)
        AS break_even_loss
FROM capped
GROUP BY cap_pct, category
