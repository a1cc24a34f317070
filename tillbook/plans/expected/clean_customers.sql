SELECT
    customer_id,
    {trim(customer_name)} AS customer_name,
    coalesce(nullif(email, ''), 'unknown@unknown.com') AS email,
    {label(gender)} AS gender,
    CASE
        WHEN age BETWEEN 13 AND 100 THEN age
        ELSE (SELECT floor(median(age))::INT FROM earliest_customers WHERE age BETWEEN 13 AND 100)
    END AS age,
    {label(city)} AS city,
    {label(state)} AS state,
    {date(signup_date)} AS signup_date
FROM earliest_customers
