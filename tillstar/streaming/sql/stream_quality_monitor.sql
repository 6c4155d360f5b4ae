SELECT sent_at::DATE - days_before::INT AS period_start, count(*) AS deliveries,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (review_rating IS NULL) AS missing_ratings,
       count(DISTINCT event_id) FILTER (age NOT BETWEEN 18 AND 120) AS bad_ages,
       count(DISTINCT event_id) FILTER (purchase_amount <= 0) AS bad_amounts,
       count(DISTINCT event_id) FILTER (review_rating NOT BETWEEN 1 AND 5) AS bad_ratings,
       count(DISTINCT event_id) FILTER (sent_at > purchased_at + INTERVAL 24 HOURS) AS late_events
FROM (SELECT *, unnest(range(7)) AS days_before FROM purchase_feed)
GROUP BY ALL
