SELECT unnest([
    'CATEGORIES', 'SUPPLIERS', 'MARKETING_CAMPAIGNS', 'COUPONS', 'PRODUCTS', 'INVENTORY', 'CUSTOMERS', 'ORDERS',
    'ORDER_ITEMS', 'PAYMENTS', 'SHIPMENTS', 'RETURNS', 'REVIEWS', 'WEB_SESSIONS'
]) AS table_name
