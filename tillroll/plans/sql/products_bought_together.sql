-- star: product pairs found together in two orders or more, with lift
WITH basket AS (SELECT DISTINCT transaction_id, product_id FROM fact),
n AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY 1),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM basket a JOIN basket b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together,
       orders_together / CAST(x.orders AS DOUBLE) AS share_of_a, orders_together / CAST(y.orders AS DOUBLE) AS share_of_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM basket) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pair JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
