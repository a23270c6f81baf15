-- Silent days that follow the same number of selling days belong to one run.
WITH sold AS (
    SELECT DISTINCT store_id, sale_date, true AS has_sold FROM sales WHERE sale_date IS NOT NULL
), watched AS (
    SELECT store_id, sale_date
    FROM (SELECT store_id, min(sale_date) AS first_day FROM sold GROUP BY ALL)
    JOIN (SELECT DISTINCT sale_date FROM sold) ON sale_date >= first_day
    SEMI JOIN dim_stores USING (store_id)
), numbered AS (
    SELECT *, count(has_sold) OVER (PARTITION BY store_id ORDER BY sale_date) AS run
    FROM watched
    LEFT JOIN sold USING (store_id, sale_date)
)
SELECT store_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*) AS missed_days,
       gap_end = (SELECT max(sale_date) FROM sold) AS still_open
FROM numbered
WHERE has_sold IS NULL
GROUP BY store_id, run
HAVING count(*) >= 3
