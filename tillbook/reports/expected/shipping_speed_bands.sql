SELECT shipping_method, shipments, avg_delivery_days, delivery_bucket
FROM shipping_performance
LEFT JOIN delivery_bands ON avg_delivery_days > above AND avg_delivery_days <= up_to
