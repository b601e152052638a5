-- star: share of each first-purchase cohort buying again n months later
WITH a AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS m FROM fact),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1),
c AS (SELECT f.cohort, a.m - f.cohort AS k, count(*) AS n FROM a JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(c.k AS INTEGER) AS months_since_first, c.n AS active_customers, s.size AS cohort_size,
       CAST(((2 * CAST(c.n AS HUGEINT) * 10000 + s.size) // (2 * s.size)) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM c JOIN s USING (cohort)
ORDER BY 1, 2, 3
