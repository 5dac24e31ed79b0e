-- cast_integer: reference result over the project tables, registered as views under their names.
SELECT DISTINCT person.age.value AS value_text, person.age.min AS min_text, person.age.max AS max_text,
  (CASE WHEN regexp_full_match(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.value, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS age, (CASE WHEN regexp_full_match(regexp_replace(person.age.min, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.min, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS age_min, (CASE WHEN regexp_full_match(regexp_replace(person.age.max, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(person.age.max, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS age_max
FROM report_records WHERE person IS NOT NULL AND person.age IS NOT NULL
