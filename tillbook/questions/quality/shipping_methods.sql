-- Which shipping methods are in use?
SELECT DISTINCT shipping_method FROM shipping ORDER BY ALL
