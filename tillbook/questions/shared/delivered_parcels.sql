-- The shipments that have arrived, with their days under way.
SELECT *, datediff(delivery_date, shipping_date) AS transit_days
FROM shipping
WHERE delivery_date IS NOT NULL
