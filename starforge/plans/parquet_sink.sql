-- parquet_sink: reference result over the project tables, registered as views under their names.
SELECT * FROM stored_sales UNION ALL SELECT * FROM stored_sales
