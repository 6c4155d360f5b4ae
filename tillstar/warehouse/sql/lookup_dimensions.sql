SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY min(source_row)) AS member_id, member_name
FROM (
    SELECT source_row, unnest(['dim_locations', 'dim_shipping', 'dim_payment']) AS table_name,
           unnest([location, shipping_type, payment_method]) AS member_name
    FROM (${warehouse/first_rows})
)
GROUP BY table_name, member_name
