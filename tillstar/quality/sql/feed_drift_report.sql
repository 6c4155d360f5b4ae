WITH purchases AS (SELECT DISTINCT event_id AS source_row, * FROM purchase_feed),
both_sides AS (
    SELECT false AS is_new, category, location_name, shipping_type, payment_method, size, color, discount_applied,
           purchase_frequency_days, loyalty_segment
    FROM fact_purchases
    LEFT JOIN dim_products USING (product_id)
    LEFT JOIN dim_locations USING (location_id)
    LEFT JOIN dim_shipping USING (shipping_id)
    LEFT JOIN dim_payment USING (payment_id)
    UNION ALL
    SELECT true, category, location, shipping_type, payment_method, size, color,
           CASE discount_applied WHEN 'Yes' THEN true WHEN 'No' THEN false END, purchase_frequency_days, loyalty_segment
    FROM purchases JOIN (${preparation/derived_features}) USING (source_row)
),
shares AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           old_rows / nullif(sum(old_rows) OVER (PARTITION BY column_name), 0) AS old_share,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY column_name), 0) AS new_share
    FROM (SELECT is_new, COLUMNS(* EXCLUDE is_new)::VARCHAR FROM both_sides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY column_name, cell
)
SELECT column_name, count(*) FILTER (old_rows = 0) AS new_values,
       coalesce(sum(new_share) FILTER (old_rows = 0), 0) AS new_value_share,
       sum(abs(new_share - old_share)) / 2 AS distance
FROM shares
GROUP BY column_name
