-- star: margin percentage of each accepted product
SELECT product_id, price, cost,
       CAST(sign(price - cost) * ((2 * abs(CAST((price - cost) * 100 AS HUGEINT)) * 10000 + CAST(price * 100 AS HUGEINT))
            // (2 * CAST(price * 100 AS HUGEINT))) / 100 AS DECIMAL(10,2)) AS profit_margin_pct
FROM dim_products
