SELECT purchase_id, customer_id, season, category, loyalty_segment, discount_applied, purchase_amount
FROM fact_purchases LEFT JOIN dim_products USING (product_id)
WHERE season IN ('Fall', 'Winter')
  AND purchase_amount BETWEEN 50 AND 100
  AND (discount_applied OR loyalty_segment IN ('Loyal', 'Brand Advocate'))
