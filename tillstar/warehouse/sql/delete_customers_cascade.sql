SELECT customer_id, request_count,
       CASE WHEN customer_id IN (SELECT customer_id FROM dim_customers) THEN 'deleted' ELSE 'not_found' END AS outcome,
       count(purchase_id) AS purchases_deleted, coalesce(sum(purchase_amount), 0)::DECIMAL(20, 2) AS revenue_deleted
FROM (SELECT customer_id, count(*) AS request_count FROM delete_requests WHERE customer_id IS NOT NULL GROUP BY ALL)
LEFT JOIN fact_purchases USING (customer_id)
GROUP BY customer_id, request_count
