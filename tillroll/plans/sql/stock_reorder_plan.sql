-- star: stock cover at the last 90 days' sales, and the order that covers 30 days
WITH sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold FROM fact
  WHERE sale_date < DATE '2025-01-01' AND sale_date >= DATE '2025-01-01' - 90 GROUP BY 1)
SELECT product_id, supplier_id, stock_quantity, units_sold,
       CAST(stock_quantity * 90 AS DOUBLE) / units_sold AS days_of_cover,
       greatest(0, (30 * units_sold - CAST(stock_quantity AS BIGINT) * 90 + 89) // 90)
         + CASE WHEN stock_quantity IS NULL THEN NULL ELSE 0 END AS order_quantity
FROM sold JOIN acc_products USING (product_id)
