SELECT slice_by, slice_value, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS sales_status
FROM (
    SELECT purchase_amount, unnest(['category', 'item_name', 'location_name']) AS slice_by,
           unnest([category, item_name, location_name]) AS slice_value
    FROM (${sources/purchase_details})
)
GROUP BY slice_by, slice_value
