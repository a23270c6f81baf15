WITH options(facet, value) AS (
    SELECT 'sales_channel', sales_channel FROM labelled_sales
    UNION SELECT 'region', region FROM labelled_sales
    UNION SELECT 'store_name', store_name FROM labelled_sales
    UNION SELECT 'category', category FROM labelled_sales
    UNION SELECT 'first_date', CAST(min(sale_date) AS VARCHAR) FROM sales
    UNION SELECT 'last_date', CAST(max(sale_date) AS VARCHAR) FROM sales
)
SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM options
WHERE value IS NOT NULL
