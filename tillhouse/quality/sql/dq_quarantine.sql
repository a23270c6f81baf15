SELECT transaction_id, file_name, line_no, store_id, product_id, calculated_total AS revenue,
       [reason FOR reason IN [
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' END,
           CASE WHEN store_id IS NULL THEN 'null_store_id' END,
           CASE WHEN product_id IS NULL THEN 'null_product_id' END,
           CASE WHEN calculated_total IS NULL THEN 'null_calculated_total' END,
           CASE WHEN calculated_total <= 0 THEN 'total_not_positive' END
       ] IF reason IS NOT NULL] AS reasons
FROM sales
WHERE len(reasons) > 0
