-- The key, load time and validity of every landed row.
SELECT upper(source_table) AS table_name, lookup_id AS id, _loaded_at,
       CASE source_table WHEN 'marketing_campaigns' THEN start_date <= end_date
                         WHEN 'coupons' THEN discount_value > 0
                         ELSE true END AS passes
FROM raw_lookups
UNION ALL SELECT 'PRODUCTS', product_id, _loaded_at, unit_price > 0 AND cost >= 0 FROM raw_products
UNION ALL SELECT 'INVENTORY', inventory_id, _loaded_at, true FROM raw_inventory
UNION ALL SELECT 'CUSTOMERS', customer_id, _loaded_at, true FROM raw_customers
UNION ALL SELECT 'ORDERS', order_id, _loaded_at, total_amount >= 0 FROM raw_orders
UNION ALL SELECT 'ORDER_ITEMS', order_item_id, _loaded_at, quantity > 0 AND unit_price >= 0 FROM raw_order_items
UNION ALL SELECT 'PAYMENTS', payment_id, _loaded_at, amount >= 0 FROM raw_payments
UNION ALL SELECT 'SHIPMENTS', shipment_id, _loaded_at, delivery_date IS NULL OR delivery_date >= shipped_date
          FROM raw_shipments
UNION ALL SELECT 'RETURNS', return_id, _loaded_at, true FROM raw_returns
UNION ALL SELECT 'REVIEWS', review_id, _loaded_at, rating IS NOT NULL FROM raw_reviews
UNION ALL SELECT 'WEB_SESSIONS', session_id, _loaded_at, session_end IS NULL OR session_end >= session_start
          FROM raw_web_sessions
