-- star: revenue of each sale month by the month in which its lines arrived
WITH i AS (
  SELECT a.item_id, min(s.loaded_at) AS loaded_at FROM acc_items a JOIN shop_transaction_items s
    ON s.item_id = a.item_id AND s.transaction_id = a.transaction_id AND s.product_id = a.product_id AND s.quantity = a.quantity
    AND s.unit_price = a.unit_price AND s.line_total = a.line_total AND s.discount_percentage IS NOT DISTINCT FROM a.discount_percentage
  GROUP BY 1),
t AS (
  SELECT a.transaction_id, min(s.loaded_at) AS loaded_at FROM acc_transactions a JOIN shop_transactions s
    ON s.transaction_id = a.transaction_id AND s.customer_id = a.customer_id AND s.transaction_date = a.transaction_date
    AND s.transaction_time IS NOT DISTINCT FROM a.transaction_time AND s.payment_method = a.payment_method
    AND s.shipping_address IS NOT DISTINCT FROM a.shipping_address AND s.total_amount = a.total_amount
  GROUP BY 1),
added AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(date_trunc('month', greatest(i.loaded_at, t.loaded_at)) AS DATE) AS arrival_month,
         count(*) AS lines_added, CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue_added
  FROM fact JOIN i USING (item_id) JOIN t USING (transaction_id) GROUP BY 1, 2),
growing AS (
  SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY sale_month ORDER BY arrival_month) AS DECIMAL(32,2)) AS revenue_to_date,
         sum(revenue_added) OVER (PARTITION BY sale_month) AS revenue FROM added)
SELECT sale_month, arrival_month, lines_added, revenue_added, revenue_to_date,
       CAST(((2 * CAST(revenue_to_date * 100 AS HUGEINT) * 10000 + CAST(revenue * 100 AS HUGEINT))
         // (2 * CAST(revenue * 100 AS HUGEINT))) / 100 AS DECIMAL(5,2)) AS final_pct
FROM growing
