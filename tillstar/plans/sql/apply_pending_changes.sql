WITH customers AS MATERIALIZED (${warehouse/customer_upsert}),
outcomes AS (WITH dim_customers AS (FROM customers) FROM (${warehouse/staged_append_with_quarantine})),
extended AS MATERIALIZED (
    SELECT *, true AS was_stored FROM fact_purchases
    UNION ALL BY NAME
    SELECT *, false AS was_stored
    FROM (${quality/staged_conform_types})
    WHERE stage_row IN (SELECT stage_row FROM outcomes WHERE outcome = 'loaded')
),
corrections AS (WITH fact_purchases AS (FROM extended) FROM (${warehouse/purchase_corrections_merge})),
purchases AS (
    SELECT extended.*, corrected, NOT EXISTS (FROM delete_requests WHERE customer_id = extended.customer_id) AS stays
    FROM extended JOIN corrections USING (purchase_id)
),
unwanted AS (
    SELECT unnest(['dim_products', 'dim_locations', 'dim_shipping', 'dim_payment']) AS table_name,
           unnest([product_id, location_id, shipping_id, payment_id]) AS key
    FROM delete_requests
    EXCEPT
    SELECT unnest(['dim_products', 'dim_locations', 'dim_shipping', 'dim_payment']),
           unnest([product_id, location_id, shipping_id, payment_id])
    FROM purchases
    WHERE stays
),
fates AS (
    SELECT 'fact_purchases' AS table_name, was_stored, corrected AS changed, stays FROM purchases
    UNION ALL
    SELECT 'dim_customers', merge_action <> 'inserted', merge_action = 'updated',
           NOT EXISTS (FROM delete_requests WHERE customer_id = customers.customer_id)
    FROM customers
    UNION ALL
    SELECT table_name, true, false, unwanted.key IS NULL
    FROM (${sources/table_keys}) AS stored LEFT JOIN unwanted USING (table_name, key)
    WHERE table_name NOT IN ('fact_purchases', 'dim_customers') AND stored.key IS NOT NULL
    UNION ALL
    SELECT DISTINCT table_name, false, false, false FROM (${sources/table_keys})
)
SELECT table_name, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (stays AND NOT was_stored) AS inserted,
       count(*) FILTER (stays AND was_stored AND changed) AS updated,
       count(*) FILTER (was_stored AND NOT stays) AS deleted, count(*) FILTER (stays) AS rows_after
FROM fates
GROUP BY table_name
