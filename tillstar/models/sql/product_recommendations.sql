WITH bought AS (
    SELECT customer_id, product_id
    FROM fact_purchases
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_id % 5 <> 0
    GROUP BY customer_id, product_id
), products AS (
    SELECT product_id, floor(count(*) / sum(count(*)) OVER () * 1e-1 * 1e9) AS popularity
    FROM bought
    GROUP BY product_id
), companions AS (
    SELECT one.product_id AS anchor,
           other.product_id,
           floor(count(*) / (sum(count(*)) OVER (PARTITION BY one.product_id) + 100) * 1e9) AS affinity
    FROM bought AS one
    JOIN bought AS other ON one.customer_id = other.customer_id AND one.product_id <> other.product_id
    GROUP BY one.product_id, other.product_id
), affinities AS (
    SELECT customer_id, companions.product_id, sum(affinity) AS affinity
    FROM bought JOIN companions ON bought.product_id = anchor
    GROUP BY customer_id, companions.product_id
), unseen AS (
    -- Unlike the query, this scores every product for every customer, and so shows that no candidate is missed.
    FROM (FROM (SELECT DISTINCT customer_id FROM bought), products) ANTI JOIN bought USING (customer_id, product_id)
)
SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY coalesce(affinity, 0) + popularity DESC, product_id
       )::INTEGER AS suggestion_rank,
       product_id
FROM unseen LEFT JOIN affinities USING (customer_id, product_id)
QUALIFY suggestion_rank <= 10
