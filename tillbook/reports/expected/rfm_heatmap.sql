SELECT
    f_score,
    avg(monetary) FILTER (r_score = 1) AS r1,
    avg(monetary) FILTER (r_score = 2) AS r2,
    avg(monetary) FILTER (r_score = 3) AS r3,
    avg(monetary) FILTER (r_score = 4) AS r4,
    avg(monetary) FILTER (r_score = 5) AS r5
FROM rfm_scores
GROUP BY f_score
