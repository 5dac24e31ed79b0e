-- surrogate_keys: reference result over the project tables, registered as views under their names.
WITH m AS (WITH codes AS (SELECT DISTINCT security_code FROM report_records WHERE security_code IS NOT NULL),
s AS (SELECT security_code, customer_id, loaded_at, row_number() OVER (PARTITION BY security_code ORDER BY customer_id) AS rn FROM stored_customers)
SELECT c.security_code, s.customer_id, s.loaded_at FROM codes c LEFT JOIN s ON s.security_code = c.security_code AND s.rn = 1),
mx AS (SELECT coalesce(max(CASE WHEN customer_id > 0 THEN customer_id END), 0) AS mk FROM stored_customers)
SELECT security_code, customer_id, 0 AS is_new FROM m WHERE customer_id IS NOT NULL
UNION ALL
SELECT security_code, CAST((SELECT mk FROM mx) + row_number() OVER (ORDER BY security_code COLLATE "binary") AS BIGINT), 1 FROM m WHERE customer_id IS NULL
