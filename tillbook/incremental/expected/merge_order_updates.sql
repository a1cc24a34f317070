WITH accepted AS (
    SELECT * EXCLUDE (update_id)
    FROM latest_order_versions
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
),
changed AS (SELECT * FROM accepted EXCEPT SELECT * FROM clean_orders)
SELECT *, if(order_id IN (SELECT order_id FROM clean_orders), 'updated', 'inserted') AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM clean_orders ANTI JOIN changed USING (order_id)
