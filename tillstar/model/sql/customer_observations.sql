-- Each customer, staged for the dimension, as every load saw them.
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, city, state, country, age,
       CASE WHEN age >= 65 THEN '65+'
            WHEN age >= 25 THEN printf('%d-%d', age - (age - 25) % 10, age - (age - 25) % 10 + 9)
            WHEN age < 25 THEN '18-24'
            ELSE 'Unknown' END AS age_band,
       gender, signup_date,
       md5(array_to_string([coalesce(part, '') FOR part IN
           [first_name, last_name, email, city, state, country, CAST(age AS VARCHAR), gender]], '|')) AS row_hash,
       _loaded_at
FROM customers_per_load
