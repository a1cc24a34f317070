SELECT * REPLACE ({label(shipping_method)} AS shipping_method)
FROM (
    SELECT *
    FROM raw_shipping
    QUALIFY row_number() OVER (PARTITION BY shipping_id ORDER BY export_row) = 1
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_row) = 1
