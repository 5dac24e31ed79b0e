-- product_affinity: reference result over the project tables, registered as views under their names.
WITH b AS (SELECT DISTINCT customer_id, product_id FROM stored_sales WHERE customer_id NOT IN (-1, -2, -3) AND product_id NOT IN (-1, -2, -3)),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, pairs.buyers, pa.buyers AS buyers_a, pb.buyers AS buyers_b,
  CAST(pairs.buyers AS DOUBLE) * n / (CAST(pa.buyers AS DOUBLE) * pb.buyers) AS lift
FROM pairs, n JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b WHERE 100 * pairs.buyers >= n
