SELECT count(*) AS row_count,
       count(*) FILTER ((discount_applied = promo_code_used) IS NOT TRUE) AS mismatch_count,
       count(*) FILTER (discount_applied IS NULL OR promo_code_used IS NULL) AS null_mismatch_count,
       mismatch_count = 0 AS all_equal
FROM raw_purchases
