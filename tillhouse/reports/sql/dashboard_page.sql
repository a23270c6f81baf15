WITH selected AS (
    SELECT * FROM labelled_sales
    WHERE sale_date BETWEEN '2024-02-01' AND '2025-03-31'
      AND sales_channel IN ('Shop', 'Web', 'Direct')
      AND region IN ('Coast', 'Lakes', 'Plains', 'Other / Custom')
), placed AS (
    SELECT calculated_total, gross_profit, unnest([
        ['day', CAST(sale_date AS VARCHAR)],
        ['category', category],
        ['store', region, store_name],
        ['channel', sales_channel],
        ['payment', sales_channel, payment_method]
    ]) AS heading
    FROM selected
)
SELECT heading[1] AS panel, heading[2] AS label_1, heading[3] AS label_2,
       count(*) AS orders, sum(calculated_total) AS revenue, sum(gross_profit) AS profit
FROM placed
GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(calculated_total), sum(gross_profit) FROM selected
