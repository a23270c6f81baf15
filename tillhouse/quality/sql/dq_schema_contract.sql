WITH rules(table_name, column_names, rule, bound) AS (VALUES
    ('dim_stores', ['store_id', 'store_name', 'city', 'region'], 'required', NULL),
    ('dim_stores', ['store_id', 'city', 'region'], 'length', 50),
    ('dim_stores', ['store_name'], 'length', 100),
    ('dim_products', ['product_id', 'product_name', 'category', 'unit_price', 'cost_price'],
        'required', NULL),
    ('dim_products', ['product_id', 'category'], 'length', 50),
    ('dim_products', ['supplier'], 'length', 100),
    ('dim_products', ['product_name'], 'length', 150),
    ('dim_customers', ['customer_id', 'customer_name'], 'required', NULL),
    ('dim_customers', ['gender'], 'length', 20),
    ('dim_customers', ['loyalty_tier'], 'length', 30),
    ('dim_customers', ['customer_id'], 'length', 50),
    ('dim_customers', ['customer_name'], 'length', 100),
    ('fact_sales', ['transaction_id', 'store_id', 'customer_id', 'product_id',
        'transaction_timestamp', 'sale_date', 'quantity', 'unit_price', 'net_unit_price',
        'calculated_total', 'total_cost', 'gross_profit'], 'required', NULL),
    ('fact_sales', ['transaction_id', 'store_id', 'customer_id', 'product_id',
        'payment_method', 'sales_channel'], 'length', 50),
    ('fact_sales', ['discount_pct'], 'precision', 5),
    ('fact_sales', ['net_unit_price'], 'precision', 10),
    ('fact_sales', ['calculated_total', 'total_cost', 'gross_profit'], 'precision', 12)
), texts AS (
    SELECT 'fact_sales' AS table_name, [CAST(COLUMNS(*) AS VARCHAR)] FROM sales
    UNION ALL BY NAME
    SELECT 'dim_stores' AS table_name, [CAST(COLUMNS(*) AS VARCHAR)] FROM dim_stores
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, [CAST(COLUMNS(*) AS VARCHAR)] FROM dim_products
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, [CAST(COLUMNS(*) AS VARCHAR)] FROM dim_customers
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name, rule,
       count(cell) FILTER (CASE rule
           WHEN 'required' THEN cell[1] IS NULL
           WHEN 'length' THEN length(cell[1]) > bound
           ELSE TRY_CAST(cell[1] AS DECIMAL(36, 6)) % 0.01 <> 0
             OR abs(TRY_CAST(cell[1] AS DECIMAL(36, 6))) >= 10 ** (bound - 2)
       END) AS violations,
       count(cell) AS total_rows,
       violations = 0 AS passed
FROM (SELECT table_name, unnest(column_names) AS column_name, rule, bound FROM rules)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
