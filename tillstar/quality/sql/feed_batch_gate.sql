SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (review_rating IS NULL) AS missing_ratings,
       count(*) FILTER (age NOT BETWEEN 18 AND 120) AS bad_ages,
       count(*) FILTER (purchase_amount <= 0) AS bad_amounts,
       count(*) FILTER (review_rating NOT BETWEEN 1 AND 5) AS bad_ratings,
       count(*) - count(DISTINCT [customer_id]) AS duplicate_customers,
       CASE WHEN bad_amounts + bad_ratings > 0 THEN 'fail'
            WHEN bad_ages + duplicate_customers > 0 THEN 'warn'
            ELSE 'pass' END AS verdict
FROM (SELECT DISTINCT * FROM purchase_feed)
GROUP BY batch_id
