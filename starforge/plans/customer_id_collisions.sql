-- customer_id_collisions: reference result over the project tables, registered as views under their names.
WITH p AS (SELECT DISTINCT id_number, security_code FROM (SELECT r.*,
  CASE WHEN person IS NOT NULL THEN coalesce(person.given_names, '') END AS given_name,
  CASE WHEN person IS NOT NULL THEN coalesce(person.first_surname, '') END AS first_surname,
  CASE WHEN person IS NOT NULL THEN coalesce(person.second_surname, '') END AS second_surname,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].city, '') END AS city,
  CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].state, '') END AS state,
  (CASE WHEN regexp_full_match(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(regexp_replace(CASE WHEN person IS NOT NULL AND coalesce(len(person.identification), 0) > 0 THEN coalesce(person.identification[1].number, '') END, '^\s+|\s+$', '', 'g'), '^0+([0-9])', '\1') END) AS id_number,
  CASE WHEN person.age IS NOT NULL THEN (CASE WHEN regexp_full_match(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g') AS BIGINT) END) END AS age
FROM report_records r) WHERE security_code IS NOT NULL AND id_number IS NOT NULL)
SELECT id_number, count(*) AS codes, list_sort(list(security_code)) AS security_codes FROM p GROUP BY id_number HAVING count(*) > 1
