-- Which product categories are in use?
SELECT DISTINCT category FROM products ORDER BY ALL
