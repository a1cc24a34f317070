-- Does an order id occur more than once?
SELECT order_id, count(*) AS occurrences FROM orders GROUP BY ALL HAVING occurrences > 1
