-- sentinel_members: reference result over the project tables, registered as views under their names.
SELECT * FROM stored_customers UNION ALL
SELECT * FROM (SELECT k AS customer_id, CAST(k AS VARCHAR) AS security_code, CAST(k AS VARCHAR) AS id_number, label AS given_name, label AS first_surname,
  label AS second_surname, label AS city, label AS state, k AS age, (SELECT max(loaded_at) FROM stored_customers) AS loaded_at FROM (SELECT * FROM (VALUES (-1::BIGINT, 'Sin Información'), (-2::BIGINT, 'No Aplica'), (-3::BIGINT, 'Sin Información Fuente')) t(k, label))) WHERE customer_id NOT IN (SELECT customer_id FROM stored_customers)
