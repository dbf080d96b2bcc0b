-- Each customer, cleaned, as every load saw them.
SELECT customer_id,
       title_case(first_name) AS first_name,
       title_case(last_name) AS last_name,
       lower(trim(email, ' ')) AS email,
       signup_date,
       title_case(country) AS country,
       title_case(state) AS state,
       title_case(city) AS city,
       if(age >= 13 AND age <= 120, age, NULL) AS age,
       upper(trim(gender, ' ')) AS gender,
       _loaded_at, _ingestion_id
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id, _loaded_at
    ORDER BY _loaded_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
             signup_date DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST,
             age DESC NULLS LAST, gender DESC NULLS LAST, _ingestion_id DESC
) = 1
