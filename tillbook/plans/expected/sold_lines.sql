SELECT *
FROM order_items_enriched
WHERE order_id IN (SELECT order_id FROM clean_orders WHERE order_status <> 'Cancelled')
