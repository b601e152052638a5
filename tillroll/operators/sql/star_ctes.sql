-- Reference definition of the accepted production rows and the sales star,
-- written for DuckDB over the raw feeds. Report SQL is appended after it.
WITH
c_collapsed AS (
  SELECT DISTINCT customer_id, first_name, last_name, email, phone, registration_date,
         city, state, country, age_group
  FROM shop_customers
),
c_survive AS (
  SELECT * FROM c_collapsed
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND registration_date IS NOT NULL
    AND coalesce(length(customer_id) <= 20, true) AND coalesce(length(first_name) <= 100, true)
    AND coalesce(length(last_name) <= 100, true) AND coalesce(length(email) <= 255, true)
    AND coalesce(length(phone) <= 20, true) AND coalesce(length(city) <= 100, true)
    AND coalesce(length(state) <= 100, true) AND coalesce(length(country) <= 100, true)
    AND coalesce(length(age_group) <= 20, true)
),
c_counted AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_id,
            count(*) OVER (PARTITION BY email) AS n_email
  FROM c_survive
),
acc_customers AS (
  SELECT * EXCLUDE (n_id, n_email) FROM c_counted WHERE n_id = 1 AND n_email = 1
),
p_collapsed AS (
  SELECT DISTINCT product_id, product_name, category, sub_category, price, cost, brand,
         stock_quantity, supplier_id
  FROM shop_products
),
p_survive AS (
  SELECT * FROM p_collapsed
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND price IS NOT NULL AND cost IS NOT NULL
    AND coalesce(price > 0, true) AND coalesce(cost > 0, true) AND coalesce(stock_quantity >= 0, true)
    AND coalesce(length(product_id) <= 20, true) AND coalesce(length(product_name) <= 255, true)
    AND coalesce(length(category) <= 100, true) AND coalesce(length(sub_category) <= 100, true)
    AND coalesce(length(brand) <= 100, true) AND coalesce(length(supplier_id) <= 20, true)
),
acc_products AS (
  SELECT * EXCLUDE (n_id) FROM (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_id FROM p_survive
  ) WHERE n_id = 1
),
t_collapsed AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_date, transaction_time, payment_method,
         shipping_address, total_amount
  FROM shop_transactions
),
t_survive AS (
  SELECT * FROM t_collapsed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    AND payment_method IS NOT NULL AND total_amount IS NOT NULL
    AND coalesce(total_amount >= 0, true)
    AND coalesce(length(transaction_id) <= 20, true) AND coalesce(length(customer_id) <= 20, true)
    AND coalesce(length(transaction_time) <= 100, true) AND coalesce(length(payment_method) <= 100, true)
    AND coalesce(length(shipping_address) <= 500, true)
),
t_unique AS (
  SELECT * EXCLUDE (n_id) FROM (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_id FROM t_survive
  ) WHERE n_id = 1
),
acc_transactions AS (
  SELECT * FROM t_unique t
  WHERE EXISTS (SELECT 1 FROM acc_customers c WHERE c.customer_id = t.customer_id)
),
i_collapsed AS (
  SELECT DISTINCT item_id, transaction_id, product_id, quantity, unit_price, discount_percentage, line_total
  FROM shop_transaction_items
),
i_survive AS (
  SELECT * FROM i_collapsed
  WHERE item_id IS NOT NULL AND transaction_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
    AND coalesce(quantity > 0, true) AND coalesce(unit_price > 0, true) AND coalesce(line_total > 0, true)
    AND coalesce(discount_percentage >= 0 AND discount_percentage <= 100, true)
    AND coalesce(length(item_id) <= 20, true) AND coalesce(length(transaction_id) <= 20, true)
    AND coalesce(length(product_id) <= 20, true)
),
i_unique AS (
  SELECT * EXCLUDE (n_id) FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_id FROM i_survive
  ) WHERE n_id = 1
),
acc_items AS (
  SELECT * FROM i_unique i
  WHERE EXISTS (SELECT 1 FROM acc_transactions t WHERE t.transaction_id = i.transaction_id)
    AND EXISTS (SELECT 1 FROM acc_products p WHERE p.product_id = i.product_id)
),
fact AS (
  SELECT i.item_id, i.transaction_id, t.customer_id, i.product_id,
         t.payment_method AS payment_method_name,
         CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
         t.transaction_date AS sale_date,
         i.quantity, i.unit_price, i.discount_percentage, i.line_total,
         CAST(round(i.line_total - i.quantity * p.cost, 2) AS DECIMAL(12,2)) AS profit
  FROM acc_items i
  JOIN acc_transactions t ON t.transaction_id = i.transaction_id
  JOIN acc_products p ON p.product_id = i.product_id
  WHERE t.payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash on Delivery', 'Net Banking')
),
dim_customers AS (
  SELECT customer_id, first_name || ' ' || last_name AS full_name, email, city, state, country,
         age_group, registration_date
  FROM acc_customers
),
dim_products AS (
  SELECT product_id, product_name, category, sub_category, brand, price, cost FROM acc_products
)
