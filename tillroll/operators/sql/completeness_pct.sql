-- share of non-null cells over all columns of each staged table
WITH c AS (
  SELECT 'shop_customers' AS table_name, count(*) * 11 AS cells,
         count(customer_id) + count(first_name) + count(last_name) + count(email) + count(phone) + count(registration_date)
         + count(city) + count(state) + count(country) + count(age_group) + count(loaded_at) AS nn
  FROM shop_customers
  UNION ALL
  SELECT 'shop_products', count(*) * 10,
         count(product_id) + count(product_name) + count(category) + count(sub_category) + count(price) + count(cost)
         + count(brand) + count(stock_quantity) + count(supplier_id) + count(loaded_at)
  FROM shop_products
  UNION ALL
  SELECT 'shop_transactions', count(*) * 9,
         count(transaction_id) + count(customer_id) + count(transaction_date) + count(transaction_time)
         + count(payment_method) + count(shipping_address) + count(total_amount) + count(loaded_at) + count(batch_id)
  FROM shop_transactions
  UNION ALL
  SELECT 'shop_transaction_items', count(*) * 9,
         count(item_id) + count(transaction_id) + count(product_id) + count(quantity) + count(unit_price)
         + count(discount_percentage) + count(line_total) + count(loaded_at) + count(batch_id)
  FROM shop_transaction_items
)
SELECT table_name, cells, nn AS non_null_cells,
       CASE WHEN cells > 0 THEN CAST(((2 * CAST(nn AS HUGEINT) * 10000 + cells) // (2 * cells)) / 100 AS DECIMAL(5,2)) END
         AS completeness_pct
FROM c
