-- order lines with an id and a positive quantity, distinct over business columns
SELECT DISTINCT item_id, transaction_id, product_id, quantity, unit_price, discount_percentage, line_total
FROM shop_transaction_items WHERE item_id IS NOT NULL AND quantity > 0
