WITH favorites AS (
    SELECT customer_id, category AS favorite_category
    FROM fact_purchases JOIN dim_products USING (product_id)
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, age_group, count(purchase_id) AS order_count,
       count(*) FILTER (discount_applied) AS discounted_orders,
       coalesce(sum(purchase_amount), 0)::DECIMAL(20, 2) AS total_spend,
       avg(review_rating) FILTER (NOT review_rating_imputed) AS average_rating, favorite_category,
       max(purchase_id) AS last_purchase_id, arg_max(loyalty_segment, purchase_id) AS loyalty_segment
FROM dim_customers LEFT JOIN fact_purchases USING (customer_id) LEFT JOIN favorites USING (customer_id)
GROUP BY ALL
