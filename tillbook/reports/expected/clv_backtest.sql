WITH histories AS (
    SELECT
        customer_id,
        cutoff,
        count(*) FILTER (order_date <= cutoff) AS placed,
        sum(revenue) FILTER (order_date <= cutoff) AS spent,
        max(order_date) FILTER (order_date <= cutoff) - min(order_date) AS tenure,
        sum(revenue) FILTER (order_date > cutoff) AS later
    FROM (SELECT *, max(order_date) OVER () - 365 AS cutoff FROM dated_sales)
    GROUP BY ALL
    HAVING placed > 0
),
valued AS (
    SELECT
        *,
        {cents(spent; placed)} * placed AS spend,
        if(tenure <= 720, {cents(spend * 3; 2)}, {cents(spend * 1080; tenure)}) AS clv
    FROM histories JOIN segments_as_of USING (customer_id, cutoff)
),
ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY clv, customer_id) - 1 AS step,
        greatest(count(*) OVER () - 1, 1) AS steps
    FROM valued
),
labelled AS (
    SELECT 'segment' AS scheme, segment AS label, clv, later FROM ranked
    UNION ALL
    SELECT
        'clv_tier',
        ['Low', 'Medium', 'High', 'Top'][greatest(1, (4 * step + steps - 1) // steps)],
        clv,
        later
    FROM ranked
)
SELECT
    scheme,
    label,
    count(*) AS customers,
    count(later) AS returning_customers,
    sum(clv)::DOUBLE AS estimated_clv,
    coalesce(sum(later), 0)::DOUBLE AS later_revenue,
    later_revenue / customers / (SELECT nullif(sum(later), 0)::DOUBLE / count(*) FROM ranked)
        AS revenue_lift
FROM labelled
GROUP BY scheme, label
