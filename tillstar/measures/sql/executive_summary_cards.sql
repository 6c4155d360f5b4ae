WITH selections (selection_name, genders, seasons) AS (
    VALUES ('everything', NULL, NULL), ('women', ['Female'], NULL), ('winter_both', ['Male', 'Female'], ['Winter']),
           ('men_warm', ['Male'], ['Spring', 'Summer']), ('monsoon', NULL, ['Monsoon'])
),
gender_labels AS (
    SELECT selection_name, CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS only_gender
    FROM selections LEFT JOIN dim_customers ON list_contains(genders, gender)
    GROUP BY ALL
)
SELECT selection_name,
       concat('Executive Financial Summary - ', CASE WHEN genders IS NULL THEN 'All Genders' ELSE only_gender END,
              ' | Season: ',
              CASE WHEN seasons IS NULL THEN 'All Seasons' WHEN count(DISTINCT season) = 1 THEN min(season) END)
           AS executive_title,
       sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, count(purchase_id) AS order_count,
       coalesce(avg(purchase_amount), 0) AS aov
FROM selections
JOIN gender_labels USING (selection_name)
LEFT JOIN (FROM fact_purchases LEFT JOIN dim_customers USING (customer_id))
       ON (genders IS NULL OR list_contains(genders, gender)) AND (seasons IS NULL OR list_contains(seasons, season))
GROUP BY selection_name, genders, seasons, only_gender
