-- customer_history_dimension: reference result over the project tables, registered as views under their names.
WITH flat AS (SELECT r.*,
  CASE WHEN person IS NOT NULL THEN coalesce(person.given_names, '') END AS given_name,
  CASE WHEN person IS NOT NULL THEN coalesce(person.first_surname, '') END AS first_surname,
  CASE WHEN person IS NOT NULL THEN coalesce(person.second_surname, '') END AS second_surname,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].city, '') END AS city,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].state, '') END AS state,
  (CASE WHEN regexp_full_match(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '^0+([0-9])', '\1') END) AS id_number,
  CASE WHEN person.age IS NOT NULL THEN (CASE WHEN regexp_full_match(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g') AS BIGINT) END) END AS age
FROM report_records r),
timed AS (SELECT * FROM (SELECT *, (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END) AS c_us FROM flat) WHERE c_us IS NOT NULL),
one AS (SELECT * FROM timed WHERE security_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY security_code, c_us ORDER BY received_at DESC, given_name ASC NULLS FIRST, first_surname ASC NULLS FIRST, second_surname ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, id_number ASC NULLS FIRST, age ASC NULLS FIRST) = 1),
changed AS (SELECT *, lag(c_us) OVER w IS NULL OR (given_name, first_surname, second_surname, city, state, id_number, age) IS DISTINCT FROM
    (lag(given_name) OVER w, lag(first_surname) OVER w, lag(second_surname) OVER w, lag(city) OVER w, lag(state) OVER w, lag(id_number) OVER w, lag(age) OVER w) AS starts
  FROM one WINDOW w AS (PARTITION BY security_code ORDER BY c_us))
SELECT security_code, CAST(row_number() OVER v AS INTEGER) AS version, given_name, first_surname, second_surname, city, state, id_number, age,
  make_timestamptz(c_us) AS valid_from, make_timestamptz(lead(c_us) OVER v) AS valid_to
FROM changed WHERE starts WINDOW v AS (PARTITION BY security_code ORDER BY c_us)
