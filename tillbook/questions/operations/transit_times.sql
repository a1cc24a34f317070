-- How long are delivered parcels under way, and at what cost, per shipping method?
SELECT
    shipping_method,
    count(*) AS shipments,
    ratio_of(sum(transit_days), count(transit_days)) AS avg_delivery_days,
    ratio_of(sum(shipping_cost), count(shipping_cost)) AS avg_shipping_cost
FROM delivered_parcels
GROUP BY shipping_method
ORDER BY avg_delivery_days, shipping_method
