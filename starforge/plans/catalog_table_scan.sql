-- catalog_table_scan: the stored fact, read back through its catalog name.
SELECT * FROM stored_sales
