WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS parts
    FROM signup_csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'customer_id,')
),
unquoted AS (
    SELECT
        *,
        list_transform(
            parts, lambda p: nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '')
        ) AS fields
    FROM split
),
judged AS (
    SELECT
        *,
        (
            len(parts) = 8
            AND array_to_string(parts, ',') = line_text
            AND regexp_full_match(fields[1], '[0-9]{1,18}')
            AND (fields[5] IS NULL OR regexp_full_match(fields[5], '-?[0-9]{1,3}(\.0)?'))
        ) IS TRUE AS accepted
    FROM unquoted
)
SELECT
    line_id,
    file_name,
    accepted,
    f[1]::BIGINT AS customer_id,
    f[2] AS customer_name,
    f[3] AS email,
    f[4] AS gender,
    f[5]::DOUBLE::INT AS age,
    f[6] AS city,
    f[7] AS state,
    f[8] AS signup_date
FROM (SELECT *, if(accepted, fields, NULL) AS f FROM judged)
