SELECT order_item_id, quantity, unit_price, discount, tax, line_total
FROM silver_order_items
ORDER BY order_item_id
LIMIT 5
