-- product_name_variants: reference result over the project tables, registered as views under their names.
WITH n AS (SELECT DISTINCT product_name FROM sales_rows WHERE product_name IS NOT NULL),
f AS (SELECT product_name, trim(regexp_replace(lower(nfc_normalize(product_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name FROM n)
SELECT folded_name, count(*) AS variants, list_sort(list(product_name)) AS names FROM f GROUP BY folded_name HAVING count(*) > 1
