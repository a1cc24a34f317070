SELECT * FROM orders_enriched WHERE order_status <> 'Cancelled'
