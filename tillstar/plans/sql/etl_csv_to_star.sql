SELECT purchase_id, customer_id, product_id, location_id, shipping_id, payment_id, size, color, season, review_rating,
       review_rating_imputed, discount_applied, purchase_amount, previous_purchases, purchase_frequency_days,
       estimated_clv, estimated_annual_spend, sentiment_class, loyalty_segment
FROM (${plans/csv_first_purchases})
