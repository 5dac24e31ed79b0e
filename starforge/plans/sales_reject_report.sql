-- sales_reject_report: reference result over the project tables, registered as views under their names.
SELECT source_file, count(*) AS rows,
  count(CASE WHEN id_number IS NULL THEN 1 END) AS missing_buyer,
  count(CASE WHEN product_name IS NULL THEN 1 END) AS missing_product,
  count(CASE WHEN quantity IS NULL THEN 1 END) AS missing_quantity,
  count(CASE WHEN quantity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL THEN 1 END) AS unreadable_quantity,
  count(CASE WHEN unit_price IS NULL THEN 1 END) AS missing_price,
  count(CASE WHEN unit_price IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NULL THEN 1 END) AS unreadable_price,
  count(CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END) IS NULL THEN 1 END) AS no_line_total
FROM sales_rows GROUP BY source_file
