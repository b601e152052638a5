-- products with an id and a positive price, distinct over business columns
SELECT DISTINCT product_id, product_name, category, sub_category, price, cost, brand, stock_quantity, supplier_id
FROM shop_products WHERE product_id IS NOT NULL AND price > 0
