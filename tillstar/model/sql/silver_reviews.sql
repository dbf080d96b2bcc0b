SELECT review_id, order_id, product_id, customer_id,
       if(rating >= 1 AND rating <= 5, rating, NULL) AS rating,
       trim(review_text, ' ') AS review_text,
       review_date,
       _loaded_at, _ingestion_id
FROM raw_reviews
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY _loaded_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             rating DESC NULLS LAST, review_text DESC NULLS LAST, review_date DESC NULLS LAST, _ingestion_id DESC
) = 1
