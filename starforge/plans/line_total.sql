-- line_total: reference result over the project tables, registered as views under their names.
SELECT DISTINCT unit_price, quantity, (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END) AS line_total FROM sales_rows
