SELECT purchase_id, customer_id, request_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY purchase_id) AS purchase_number,
       age, gender, product_id, season, purchase_amount
FROM fact_purchases
JOIN dim_customers USING (customer_id)
JOIN (SELECT customer_id, min(request_id) AS request_id FROM delete_requests GROUP BY ALL) USING (customer_id)
