SELECT column_name, count(number) AS value_count, avg(number) AS mean_value, stddev_samp(number) AS std_dev,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM unnest(['customer_id', 'age', 'purchase_amount', 'review_rating', 'previous_purchases']) AS names (column_name)
LEFT JOIN (${profiling/numeric_cells}) USING (column_name)
GROUP BY ALL
