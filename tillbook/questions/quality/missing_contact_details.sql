-- How many customers lack a name, an email or a city?
SELECT
    count_if(customer_name IS NULL) AS null_customer_name,
    count_if(email IS NULL) AS null_email,
    count_if(city IS NULL) AS null_city
FROM customers
