-- cast_decimal: reference result over the project tables, registered as views under their names.
SELECT DISTINCT 'quantity' AS field, quantity AS text, CAST((CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS DECIMAL(16,6)) AS value FROM sales_rows
UNION ALL SELECT DISTINCT 'unit_price', unit_price, (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) FROM sales_rows
