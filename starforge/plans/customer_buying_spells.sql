-- customer_buying_spells: reference result over the project tables, registered as views under their names.
WITH lk AS (SELECT id_number, min(customer_id) AS customer_id FROM stored_customers WHERE id_number IS NOT NULL GROUP BY id_number),
once AS (SELECT source_file, line_no, any_value(id_number) AS id_number,
    any_value((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END)) AS t
  FROM sales_rows GROUP BY source_file, line_no),
s AS (SELECT customer_id, t, try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS day
  FROM once JOIN lk USING (id_number) WHERE customer_id NOT IN (-1, -2, -3)),
d AS (SELECT customer_id, day, count(*) AS n, sum(t) AS t FROM s WHERE day IS NOT NULL GROUP BY customer_id, day),
m AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) > 14, TRUE) AS starts FROM d),
r AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY day) AS spell FROM m),
g AS (SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, CAST(sum(n) AS BIGINT) AS sales, CAST(sum(t) AS DECIMAL(26,6)) AS line_total
  FROM r GROUP BY customer_id, spell)
SELECT *, CAST(first_day - lag(last_day) OVER (PARTITION BY customer_id ORDER BY first_day) AS INTEGER) AS days_away FROM g
