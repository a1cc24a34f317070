-- Which payment methods are in use?
SELECT DISTINCT payment_method FROM payments ORDER BY ALL
