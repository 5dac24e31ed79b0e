-- sales_file_arrival_lag: reference result over the project tables, registered as views under their names.
WITH f AS (SELECT source_file, min(received_at) AS received_at, count(*) AS rows FROM sales_rows GROUP BY source_file),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sales_rows) GROUP BY source_file),
b AS (SELECT source_file, try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS business_day FROM f)
SELECT f.source_file, b.business_day, f.received_at,
  CAST(floor((epoch_us(f.received_at) - epoch_us(b.business_day::TIMESTAMP)) / 86400000000) AS INTEGER) AS lag_days, f.rows, d.distinct_rows
FROM f JOIN d USING (source_file) JOIN b USING (source_file)
