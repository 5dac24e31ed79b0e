-- report_dedup: reference result over the project tables, registered as views under their names.
SELECT source_file, received_at, security_code, consulted_at, count(*) AS copies FROM report_records
GROUP BY source_file, received_at, security_code, consulted_at, typed_id, typed_surname, response_code, id_type, person
