WITH counts AS (
    SELECT CAST(0 AS BIGINT) AS tables_present,
           count(*) - count(transaction_id) AS null_transaction_id,
           count(*) - count(store_id) AS null_store_id,
           count(*) - count(product_id) AS null_product_id,
           count(*) - count(calculated_total) AS null_calculated_total,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) FILTER (calculated_total <= 0) AS total_not_positive
    FROM sales
)
SELECT coalesce(name, 'overall') AS check_name,
       CAST(sum(value) AS BIGINT) AS violations,
       (SELECT count(*) FROM sales) AS total_records,
       violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*))
GROUP BY ROLLUP (name)
