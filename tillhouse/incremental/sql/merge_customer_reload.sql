WITH delivered AS (
    SELECT * EXCLUDE (row_seq) FROM customer_reload
    WHERE customer_id IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY customer_id)
), actions AS (
    SELECT 'insert' AS action, * FROM delivered ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'delete', * FROM dim_customers ANTI JOIN delivered USING (customer_id)
    UNION ALL SELECT 'keep', * FROM (FROM delivered INTERSECT FROM dim_customers)
    UNION ALL
    SELECT 'update', * FROM (FROM delivered EXCEPT FROM dim_customers)
    SEMI JOIN dim_customers USING (customer_id)
)
SELECT customer_id, actions.* EXCLUDE (customer_id), dim_customers.loyalty_tier AS old_loyalty_tier
FROM actions
LEFT JOIN dim_customers USING (customer_id)
