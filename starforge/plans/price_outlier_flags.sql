-- price_outlier_flags: reference result over the project tables, registered as views under their names.
WITH s AS (SELECT source_file, line_no, product_name, (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) AS unit_price FROM sales_rows),
v AS (SELECT * FROM s WHERE product_name IS NOT NULL AND unit_price IS NOT NULL),
o AS (SELECT product_name, unit_price, row_number() OVER (PARTITION BY product_name ORDER BY unit_price) AS rn, count(*) OVER (PARTITION BY product_name) AS n FROM v),
m AS (SELECT product_name, unit_price AS median_price FROM o WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT DISTINCT ON (source_file, line_no) v.source_file, v.line_no, v.product_name, v.unit_price, m.median_price FROM v JOIN m USING (product_name)
WHERE v.unit_price > m.median_price * 10 OR v.unit_price * 10 < m.median_price
