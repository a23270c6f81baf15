WITH RECURSIVE items AS (
    SELECT DISTINCT (customer_id, store_id, transaction_timestamp) AS basket, product_id
    FROM sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL
      AND transaction_timestamp IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM items
), linked AS (
    SELECT a.product_id, b.product_id AS partner
    FROM counted a
    JOIN counted b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.holding, b.holding
    HAVING count(*) >= 2 AND 20 * count(*) >= a.holding + b.holding - count(*)
), reachable(product_id, reached) AS (
    SELECT product_id, product_id FROM items
    UNION
    SELECT reachable.product_id, partner FROM reachable JOIN linked ON reached = linked.product_id
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.product_id = reachable.product_id) AS links
FROM reachable
GROUP BY product_id
