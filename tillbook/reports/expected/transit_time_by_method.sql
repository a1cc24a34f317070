SELECT
    shipping_method,
    count(*) AS shipments,
    {ratio(sum(transit); count(transit))} AS avg_transit_days,
    {ratio(sum(shipping_cost); count(shipping_cost))} AS avg_shipping_cost,
    count(*) FILTER (transit > 7) AS late_shipments,
    {percent(late_shipments; shipments)} AS late_delivery_rate_pct
FROM (SELECT *, delivery_date - shipping_date AS transit FROM clean_shipping)
WHERE delivery_date IS NOT NULL
GROUP BY shipping_method
