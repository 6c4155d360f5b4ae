WITH findings (table_name, checked_rows, rule) AS (
    SELECT 'dim_customers', count(*), unnest([
        ('age', 'range', count(*) FILTER (age NOT BETWEEN 18 AND 120)),
        ('gender', 'domain', count(*) FILTER (gender NOT IN ('Male', 'Female', 'Non-Binary', 'Other')))])
    FROM dim_customers
    UNION ALL
    SELECT 'fact_purchases', count(*), unnest([
        ('purchase_frequency_days', 'range', count(*) FILTER (purchase_frequency_days <= 0)),
        ('previous_purchases', 'range', count(*) FILTER (previous_purchases < 0)),
        ('estimated_clv', 'range', count(*) FILTER (estimated_clv < 0)),
        ('estimated_annual_spend', 'range', count(*) FILTER (estimated_annual_spend < 0)),
        ('season', 'domain', count(*) FILTER (season NOT IN ('Spring', 'Summer', 'Fall', 'Winter'))),
        ('sentiment_class', 'domain', count(*) FILTER (sentiment_class NOT IN ('Detractor', 'Passive', 'Promoter'))),
        ('loyalty_segment', 'domain',
         count(*) FILTER (loyalty_segment NOT IN ('New', 'Regular', 'Loyal', 'Brand Advocate')))])
    FROM fact_purchases
    UNION ALL
    SELECT 'dim_locations', count(*), ('location_name', 'unique', count(*) - count(DISTINCT location_name))
    FROM dim_locations
    UNION ALL
    SELECT 'dim_shipping', count(*), ('shipping_type', 'unique', count(*) - count(DISTINCT shipping_type))
    FROM dim_shipping
    UNION ALL
    SELECT 'dim_payment', count(*), ('payment_method', 'unique', count(*) - count(DISTINCT payment_method))
    FROM dim_payment
)
SELECT table_name, rule[1] AS column_name, rule[2] AS rule_kind, checked_rows, rule[3] AS violations,
       violations = 0 AS passed
FROM findings
