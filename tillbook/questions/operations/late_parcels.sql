-- How many delivered parcels were under way for more than a week, per shipping method?
SELECT *, percent_of(late_shipments, shipments) AS late_delivery_rate_pct
FROM (
    SELECT shipping_method, count(*) AS shipments, count_if(transit_days > 7) AS late_shipments
    FROM delivered_parcels
    GROUP BY ALL
)
ORDER BY late_delivery_rate_pct DESC, shipping_method
