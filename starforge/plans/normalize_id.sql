-- normalize_id: reference result over the project tables, registered as views under their names.
SELECT DISTINCT raw_number, (CASE WHEN regexp_full_match(regexp_replace(raw_number, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN regexp_replace(regexp_replace(raw_number, '^\s+|\s+$', '', 'g'), '^0+([0-9])', '\1') END) AS id_number
FROM (SELECT person.identification[1].number AS raw_number FROM report_records) WHERE raw_number IS NOT NULL
