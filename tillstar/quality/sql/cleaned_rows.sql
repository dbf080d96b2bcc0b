-- The load time of every cleaned row.
SELECT 'CATEGORIES' AS table_name, _loaded_at FROM silver_categories
UNION ALL SELECT 'SUPPLIERS' AS table_name, _loaded_at FROM silver_suppliers
UNION ALL SELECT 'MARKETING_CAMPAIGNS' AS table_name, _loaded_at FROM silver_marketing_campaigns
UNION ALL SELECT 'COUPONS' AS table_name, _loaded_at FROM silver_coupons
UNION ALL SELECT 'PRODUCTS' AS table_name, _loaded_at FROM silver_products
UNION ALL SELECT 'INVENTORY' AS table_name, _loaded_at FROM silver_inventory
UNION ALL SELECT 'CUSTOMERS' AS table_name, _loaded_at FROM silver_customers
UNION ALL SELECT 'ORDERS' AS table_name, _loaded_at FROM silver_orders
UNION ALL SELECT 'ORDER_ITEMS' AS table_name, _loaded_at FROM silver_order_items
UNION ALL SELECT 'PAYMENTS' AS table_name, _loaded_at FROM silver_payments
UNION ALL SELECT 'SHIPMENTS' AS table_name, _loaded_at FROM silver_shipments
UNION ALL SELECT 'RETURNS' AS table_name, _loaded_at FROM silver_returns
UNION ALL SELECT 'REVIEWS' AS table_name, _loaded_at FROM silver_reviews
UNION ALL SELECT 'WEB_SESSIONS' AS table_name, _loaded_at FROM silver_web_sessions
