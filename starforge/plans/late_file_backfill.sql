-- late_file_backfill: reference result over the project tables, registered as views under their names.
WITH f AS (SELECT source_file, try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS business_day,
    coalesce(epoch_us(min(received_at)) - epoch_us(try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE::TIMESTAMP) >= 86400000000, false) AS late, count(*) AS n,
    sum((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END)) AS t
  FROM sales_rows s GROUP BY source_file)
SELECT business_day, count(*) AS files, count(*) FILTER (late) AS late_files, CAST(sum(n) AS BIGINT) AS sales,
  CAST(sum(t) AS DECIMAL(26,6)) AS line_total, bool_or(late) AS rebuilt
FROM f GROUP BY business_day
