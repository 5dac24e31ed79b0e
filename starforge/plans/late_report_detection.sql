-- late_report_detection: reference result over the project tables, registered as views under their names.
SELECT source_file, count(*) AS reports,
  count(CASE WHEN (epoch_us(received_at) - (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END)) / 3600000000.0 > 24 THEN 1 END) AS late,
  count(CASE WHEN (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END) IS NULL THEN 1 END) AS unreadable,
  CAST(max((epoch_us(received_at) - (CASE WHEN regexp_full_match(consulted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN epoch_us(try_strptime(consulted_at, '%Y-%m-%dT%H:%M:%S')) END)) / 3600000000.0) AS DOUBLE) AS max_delay_hours
FROM report_records GROUP BY source_file
