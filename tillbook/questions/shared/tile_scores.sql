-- Every buyer's scores as NTILE(5) by each measure and then by id would give them.
-- NTILE itself would sort all customers in one task. Here values are counted in a few thousand
-- bands at most. Only where a tile ends inside a band does a customer's place in it matter. It is
-- added up from the lower cells of the band and the lower ids of their cell.
WITH buyers AS (
    SELECT * FROM customer_sales WHERE last_order_date IS NOT NULL
),
measures AS (
    SELECT
        customer_id,
        zeroifnull(width_bucket(
            customer_id,
            (SELECT min(customer_id) FROM buyers),
            (SELECT max(customer_id) FROM buyers),
            1000
        )) AS id_range,
        explode(map(
            'r', datediff((SELECT max(last_order_date) FROM buyers), last_order_date),
            'f', order_count,
            'm', total_revenue
        )) AS (measure, value)
    FROM buyers
),
entries AS (
    SELECT *, floor(signum(value) * log1p(abs(value)) * 64) AS band FROM measures
),
counts AS (
    SELECT
        measure,
        band,
        count(*) AS in_band,
        sum(count(*)) OVER (PARTITION BY measure) AS everyone,
        sum(count(*)) OVER (PARTITION BY measure ORDER BY band) - count(*) AS in_lower_bands
    FROM entries
    GROUP BY measure, band
),
bands AS (
    SELECT
        measure,
        band,
        transform(
            sequence(0, 4),
            tile -> tile * (everyone DIV 5) + least(tile, everyone % 5) - in_lower_bands
        ) AS cuts,
        in_band
    FROM counts
),
marked AS (
    SELECT measure, band, cuts, exists(cuts, cut -> cut > 0 AND cut < in_band) AS is_cut FROM bands
),
banded AS (
    SELECT /*+ BROADCAST(marked) */ * FROM entries JOIN marked USING (measure, band)
),
starts AS (
    SELECT
        measure,
        value,
        id_range,
        sum(count(*)) OVER (PARTITION BY measure, band ORDER BY value, id_range) - count(*)
            AS in_lower_cells
    FROM banded
    WHERE is_cut
    GROUP BY measure, band, value, id_range
),
places AS (
    SELECT
        customer_id,
        measure,
        value,
        band,
        in_lower_cells
            + row_number() OVER (PARTITION BY measure, value, id_range ORDER BY customer_id)
            AS place
    FROM banded JOIN starts USING (measure, value, id_range)
    WHERE is_cut
    UNION ALL
    SELECT customer_id, measure, value, band, 1 FROM banded WHERE NOT is_cut
),
tiles AS (
    SELECT /*+ BROADCAST(marked) */ *, size(filter(cuts, cut -> place > cut)) AS tile
    FROM places JOIN marked USING (measure, band)
)
SELECT
    customer_id,
    max(if(measure = 'r', value, NULL))::INT AS recency,
    max(if(measure = 'f', value, NULL))::BIGINT AS frequency,
    max(if(measure = 'm', value, NULL))::DECIMAL(18, 2) AS monetary,
    max(if(measure = 'r', 6 - tile, NULL)) AS r_score,
    max(if(measure = 'f', tile, NULL)) AS f_score,
    max(if(measure = 'm', tile, NULL)) AS m_score,
    r_score + f_score + m_score AS rfm_sum
FROM tiles
GROUP BY customer_id
