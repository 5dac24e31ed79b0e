-- customer_age_band_sales: reference result over the project tables, registered as views under their names.
SELECT CASE WHEN c.age >= 0 THEN CAST(floor(c.age / 10) * 10 AS BIGINT) END AS age_band, count(*) AS sales,
  count(DISTINCT s.customer_id) AS buyers, CAST(sum(s.line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id GROUP BY 1
