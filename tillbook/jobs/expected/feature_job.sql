SELECT
    (SELECT count(*) FROM order_items_enriched) AS line_rows,
    (SELECT count(*) FROM orders_enriched) AS order_rows,
    (SELECT count(*) FROM customer_features) AS customer_rows,
    total_revenue,
    total_profit,
    profit_margin_pct,
    (SELECT {percent(count(*) FILTER (is_repeat_customer); count(*))} FROM customer_features)
        AS repeat_rate_registered_pct,
    repeat_purchase_rate_pct AS repeat_rate_active_pct
FROM kpi_summary
