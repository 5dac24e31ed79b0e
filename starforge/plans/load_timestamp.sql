-- load_timestamp: reference result over the project tables, registered as views under their names.
WITH m AS (WITH codes AS (SELECT DISTINCT security_code FROM report_records WHERE security_code IS NOT NULL),
s AS (SELECT security_code, customer_id, loaded_at, row_number() OVER (PARTITION BY security_code ORDER BY customer_id) AS rn FROM stored_customers)
SELECT c.security_code, s.customer_id, s.loaded_at FROM codes c LEFT JOIN s ON s.security_code = c.security_code AND s.rn = 1) SELECT security_code, coalesce(loaded_at, (SELECT max(received_at) FROM report_records)) AS loaded_at FROM m
