-- sales_reject_rows: reference result over the project tables, registered as views under their names.
WITH r AS (
  SELECT source_file, line_no, id_number, product_name, unit_price, quantity,
    list_filter([CASE WHEN id_number IS NULL THEN 'missing_buyer' END,
                 CASE WHEN product_name IS NULL THEN 'missing_product' END,
                 CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
                 CASE WHEN quantity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL THEN 'unreadable_quantity' END,
                 CASE WHEN unit_price IS NULL THEN 'missing_price' END,
                 CASE WHEN unit_price IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NULL THEN 'unreadable_price' END,
                 CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END) IS NULL THEN 'no_line_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM sales_rows)
SELECT source_file, line_no, any_value(id_number) AS id_number, any_value(product_name) AS product_name,
  any_value(unit_price) AS unit_price, any_value(quantity) AS quantity, any_value(reasons) AS reasons, count(*) AS copies
FROM r WHERE len(reasons) > 0 GROUP BY source_file, line_no
