-- duplicate_sales_report: reference result over the project tables, registered as views under their names.
SELECT source_file, line_no, product_name, copies FROM (
  SELECT source_file, line_no, id_number, buyer_name, product_name, unit_price, quantity, received_at, count(*) AS copies FROM sales_rows
  GROUP BY source_file, line_no, id_number, buyer_name, product_name, unit_price, quantity, received_at) WHERE copies > 1
