WITH verdicts (table_name, stage_row, rule) AS (
    SELECT 'staged_customers', stage_row, unnest([
        ('age', 'range', age BETWEEN 18 AND 120),
        ('gender', 'domain', gender IN ('Male', 'Female', 'Non-Binary', 'Other'))])
    FROM staged_customers
    UNION ALL
    SELECT 'staged_purchases', stage_row, unnest([
        ('review_rating', 'range', review_rating BETWEEN 1 AND 5),
        ('purchase_amount', 'range', purchase_amount > 0),
        ('purchase_frequency_days', 'range', purchase_frequency_days > 0),
        ('previous_purchases', 'range', previous_purchases >= 0),
        ('estimated_clv', 'range', estimated_clv >= 0),
        ('estimated_annual_spend', 'range', estimated_annual_spend >= 0),
        ('season', 'domain', season IN ('Spring', 'Summer', 'Fall', 'Winter')),
        ('sentiment_class', 'domain', sentiment_class IN ('Detractor', 'Passive', 'Promoter')),
        ('loyalty_segment', 'domain', loyalty_segment IN ('New', 'Regular', 'Loyal', 'Brand Advocate'))])
    FROM staged_purchases
)
SELECT table_name, stage_row, rule[1] AS column_name, rule[2] AS rule_kind FROM verdicts WHERE NOT rule[3]
