-- null cells of the sixteen required source columns
SELECT 'shop_customers' AS table_name, c AS column_name, n AS null_cells FROM (
  SELECT unnest(['customer_id','email','first_name','last_name']) AS c,
         unnest([count(*) - count(customer_id), count(*) - count(email), count(*) - count(first_name), count(*) - count(last_name)]) AS n
  FROM shop_customers)
UNION ALL
SELECT 'shop_products', c, n FROM (
  SELECT unnest(['product_id','product_name','price','cost']) AS c,
         unnest([count(*) - count(product_id), count(*) - count(product_name), count(*) - count(price), count(*) - count(cost)]) AS n
  FROM shop_products)
UNION ALL
SELECT 'shop_transactions', c, n FROM (
  SELECT unnest(['transaction_id','customer_id','transaction_date']) AS c,
         unnest([count(*) - count(transaction_id), count(*) - count(customer_id), count(*) - count(transaction_date)]) AS n
  FROM shop_transactions)
UNION ALL
SELECT 'shop_transaction_items', c, n FROM (
  SELECT unnest(['item_id','transaction_id','product_id','quantity','line_total']) AS c,
         unnest([count(*) - count(item_id), count(*) - count(transaction_id), count(*) - count(product_id),
                 count(*) - count(quantity), count(*) - count(line_total)]) AS n
  FROM shop_transaction_items)
