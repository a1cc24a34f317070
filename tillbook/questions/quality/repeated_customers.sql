-- Does a customer id occur more than once?
SELECT customer_id, count(*) AS occurrences FROM customers GROUP BY ALL HAVING occurrences > 1
