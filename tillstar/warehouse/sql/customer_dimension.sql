SELECT customer_id, age, age_group, gender,
       CASE subscription_status WHEN 'Yes' THEN true WHEN 'No' THEN false END AS subscription_status
FROM (${warehouse/first_rows}) JOIN (${preparation/purchase_features}) USING (source_row)
