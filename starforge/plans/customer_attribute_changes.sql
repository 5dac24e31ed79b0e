-- customer_attribute_changes: reference result over the project tables, registered as views under their names.
WITH flat AS (SELECT r.*,
  CASE WHEN person IS NOT NULL THEN coalesce(person.given_names, '') END AS given_name,
  CASE WHEN person IS NOT NULL THEN coalesce(person.first_surname, '') END AS first_surname,
  CASE WHEN person IS NOT NULL THEN coalesce(person.second_surname, '') END AS second_surname,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].city, '') END AS city,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].state, '') END AS state,
  (CASE WHEN regexp_full_match(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '^0+([0-9])', '\1') END) AS id_number,
  CASE WHEN person.age IS NOT NULL THEN (CASE WHEN regexp_full_match(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g') AS BIGINT) END) END AS age
FROM report_records r),
ranked AS (
  SELECT *, (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END) AS c_us,
    row_number() OVER (PARTITION BY security_code ORDER BY (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END) DESC NULLS LAST, received_at DESC,
      given_name ASC NULLS FIRST, first_surname ASC NULLS FIRST, second_surname ASC NULLS FIRST, city ASC NULLS FIRST,
      state ASC NULLS FIRST, id_number ASC NULLS FIRST, age ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY security_code) AS reports
  FROM flat WHERE security_code IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE rn = 1),
s AS (SELECT *, row_number() OVER (PARTITION BY security_code ORDER BY customer_id) AS srn FROM stored_customers),
j AS (SELECT l.*, s.customer_id, s.id_number AS o_id, s.given_name AS o_gn, s.first_surname AS o_fs, s.second_surname AS o_ss, s.city AS o_city, s.state AS o_state, s.age AS o_age
  FROM latest l JOIN s ON s.security_code = l.security_code AND s.srn = 1),
u AS (
  SELECT security_code, customer_id, 'id_number' AS attribute, o_id AS old_value, id_number AS new_value FROM j
  UNION ALL SELECT security_code, customer_id, 'given_name', o_gn, given_name FROM j
  UNION ALL SELECT security_code, customer_id, 'first_surname', o_fs, first_surname FROM j
  UNION ALL SELECT security_code, customer_id, 'second_surname', o_ss, second_surname FROM j
  UNION ALL SELECT security_code, customer_id, 'city', o_city, city FROM j
  UNION ALL SELECT security_code, customer_id, 'state', o_state, state FROM j
  UNION ALL SELECT security_code, customer_id, 'age', CAST(o_age AS VARCHAR), CAST(age AS VARCHAR) FROM j)
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value
