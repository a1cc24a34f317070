-- The orders that count toward revenue.
SELECT * FROM orders WHERE order_status <> 'Cancelled'
