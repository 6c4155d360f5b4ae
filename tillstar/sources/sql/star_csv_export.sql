SELECT * EXCLUDE (age_group, subscription_status) FROM (${sources/purchase_details})
