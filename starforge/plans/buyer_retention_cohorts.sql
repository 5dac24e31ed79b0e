-- buyer_retention_cohorts: reference result over the project tables, registered as views under their names.
WITH lk AS (SELECT id_number, min(customer_id) AS customer_id FROM stored_customers WHERE id_number IS NOT NULL GROUP BY id_number),
b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE) AS DATE) AS month
  FROM sales_rows JOIN lk USING (id_number) WHERE customer_id NOT IN (-1, -2, -3) AND try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM b GROUP BY customer_id),
z AS (SELECT cohort, count(*) AS members FROM f GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS buyers, count(*) / any_value(members) AS share
FROM b JOIN f USING (customer_id) JOIN z USING (cohort) GROUP BY cohort, month
