WITH ranked AS (
    SELECT
        *,
        quantile_cont(recency::DECIMAL(18, 4), [0.2, 0.4, 0.6, 0.8]) OVER () AS cuts,
        greatest(count(*) OVER () - 1, 1) AS steps,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS f_step,
        row_number() OVER (ORDER BY monetary, customer_id) - 1 AS m_step
    FROM rfm_measures
),
scored AS (
    SELECT
        customer_id,
        recency,
        frequency,
        monetary,
        (5 - len(list_filter(cuts, lambda cut: round(cut, 1) < recency)))::INT AS r_score,
        greatest(1, (5 * f_step + steps - 1) // steps)::INT AS f_score,
        greatest(1, (5 * m_step + steps - 1) // steps)::INT AS m_score
    FROM ranked
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_sum
FROM scored
