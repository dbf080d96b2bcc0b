SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key, CAST(day AS DATE) AS full_date,
       year(day) AS year, quarter(day) AS quarter, month(day) AS month_num, strftime(day, '%b') AS month_name,
       day(day) AS day_of_month, isodow(day) AS day_of_week, strftime(day, '%a') AS day_name,
       week(day) AS week_of_year, isodow(day) > 5 AS is_weekend, day(day + INTERVAL 1 DAY) = 1 AS is_month_end,
       strftime(day, '%Y-%m') AS year_month
FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2029-01-01', INTERVAL 1 DAY) days(day)
UNION ALL BY NAME
SELECT -1 AS date_key, 'Unknown' AS month_name, 'Unknown' AS day_name, 'Unknown' AS year_month,
       false AS is_weekend, false AS is_month_end
