SELECT purchased_at::DATE AS sales_date, category, count(*) FILTER (NOT late) AS order_count,
       coalesce(sum(purchase_amount) FILTER (NOT late), 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(avg(purchase_amount) FILTER (NOT late), 0) AS aov, count(*) FILTER (late) AS late_orders,
       coalesce(sum(purchase_amount) FILTER (late), 0)::DECIMAL(20, 2) AS late_revenue
FROM (SELECT DISTINCT *, sent_at > purchased_at + INTERVAL 24 HOURS AS late FROM purchase_feed)
WHERE purchased_at IS NOT NULL AND purchase_amount > 0
GROUP BY ALL
