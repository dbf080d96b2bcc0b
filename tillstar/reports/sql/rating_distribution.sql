SELECT rating, count(*) AS total_reviews FROM silver_reviews GROUP BY ALL
