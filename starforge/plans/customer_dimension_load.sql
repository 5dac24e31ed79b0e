-- customer_dimension_load: reference result over the project tables, registered as views under their names.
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
b AS (SELECT security_code, id_number, given_name, first_surname, second_surname, city, state, age FROM latest WHERE security_code NOT IN ('-1', '-2', '-3')),
st AS (SELECT * EXCLUDE (srn) FROM (SELECT *, row_number() OVER (PARTITION BY security_code ORDER BY customer_id) AS srn FROM stored_customers WHERE security_code IS NOT NULL) WHERE srn = 1),
mx AS (SELECT coalesce(max(CASE WHEN customer_id > 0 THEN customer_id END), 0) AS mk FROM stored_customers),
known AS (SELECT st.customer_id, st.security_code,
    CASE WHEN b.security_code IS NOT NULL THEN b.id_number ELSE st.id_number END AS id_number,
    CASE WHEN b.security_code IS NOT NULL THEN b.given_name ELSE st.given_name END AS given_name,
    CASE WHEN b.security_code IS NOT NULL THEN b.first_surname ELSE st.first_surname END AS first_surname,
    CASE WHEN b.security_code IS NOT NULL THEN b.second_surname ELSE st.second_surname END AS second_surname,
    CASE WHEN b.security_code IS NOT NULL THEN b.city ELSE st.city END AS city,
    CASE WHEN b.security_code IS NOT NULL THEN b.state ELSE st.state END AS state,
    CASE WHEN b.security_code IS NOT NULL THEN b.age ELSE st.age END AS age, st.loaded_at
  FROM st LEFT JOIN b ON b.security_code = st.security_code),
fresh AS (SELECT CAST((SELECT mk FROM mx) + row_number() OVER (ORDER BY b.security_code COLLATE "binary") AS BIGINT) AS customer_id, b.security_code, b.id_number,
    b.given_name, b.first_surname, b.second_surname, b.city, b.state, b.age, (SELECT max(received_at) FROM report_records) AS loaded_at
  FROM b WHERE b.security_code NOT IN (SELECT security_code FROM st)),
merged AS (SELECT * FROM known UNION ALL SELECT * FROM fresh),
dim AS (SELECT * FROM merged UNION ALL SELECT * FROM (SELECT k AS customer_id, CAST(k AS VARCHAR) AS security_code, CAST(k AS VARCHAR) AS id_number, label AS given_name, label AS first_surname,
  label AS second_surname, label AS city, label AS state, k AS age, (SELECT max(received_at) FROM report_records) AS loaded_at FROM (SELECT * FROM (VALUES (-1::BIGINT, 'Sin Información'), (-2::BIGINT, 'No Aplica'), (-3::BIGINT, 'Sin Información Fuente')) t(k, label))) WHERE customer_id NOT IN (SELECT customer_id FROM st)) SELECT * FROM dim
