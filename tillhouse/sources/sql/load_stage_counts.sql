WITH lines AS (
    SELECT *,
           coalesce(quantity > 0 AND total_amount > 0, false) AS sound,
           row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1 AS wins,
           bool_or(sound) OVER (PARTITION BY transaction_id) AS has_sound_copy
    FROM sales_batches
)
SELECT file_name,
       count(*) AS raw_rows,
       count(*) FILTER (NOT wins) AS duplicate_rows,
       count(*) FILTER (wins AND NOT sound) AS invalid_rows,
       count(*) FILTER (wins AND sound) AS loaded_rows,
       count(*) FILTER (wins AND NOT sound AND has_sound_copy) AS masking_rows,
       count(*) FILTER (
           wins AND sound AND delivered_on - CAST(transaction_timestamp AS DATE) > 7
       ) AS late_rows
FROM lines
GROUP BY file_name
