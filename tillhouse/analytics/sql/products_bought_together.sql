WITH items AS (
    SELECT DISTINCT (customer_id, store_id, transaction_timestamp) AS basket, product_id
    FROM sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL
      AND transaction_timestamp IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS baskets, a.holding AS baskets_a, b.holding AS baskets_b,
       baskets / baskets_a AS confidence,
       confidence * (SELECT count(DISTINCT basket) FROM items) / baskets_b AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 2
