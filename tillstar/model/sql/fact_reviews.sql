SELECT review_id, order_id,
       coalesce(date_key, -1) AS date_key,
       coalesce(customer_key, -1) AS customer_key, customer.customer_id, customer.valid_from AS customer_valid_from,
       coalesce(product_key, -1) AS product_key, product.product_id, product.valid_from AS product_valid_from,
       rating, review_date
FROM silver_reviews review
LEFT JOIN dim_customer customer ON customer.customer_id = review.customer_id
    AND customer.valid_from <= review_date AND review_date < coalesce(customer.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_product product ON product.product_id = review.product_id
    AND product.valid_from <= review_date AND review_date < coalesce(product.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_date ON full_date = CAST(review_date AS DATE)
