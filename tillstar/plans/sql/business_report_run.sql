SELECT report, row_count, coalesce(total, 0)::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'pareto_tiers', count(*), sum(total_revenue_generated) FROM (${reports/pareto_tiers})
    UNION ALL SELECT 'rfm_segments', count(*), sum(customer_count)::BIGINT FROM (${reports/rfm_segments})
    UNION ALL SELECT 'seasonal_rank_shift', count(*), sum(current_season_revenue) FROM (${reports/seasonal_rank_shift})
    UNION ALL SELECT 'size_color_demand', count(*), sum(total_sales) FROM (${reports/size_color_demand})
    UNION ALL SELECT 'promo_nps_matrix', count(*), sum(total_revenue) FROM (${reports/promo_nps_matrix})
    UNION ALL SELECT 'shipping_economics', count(*), sum(shipment_volume)::BIGINT FROM (${reports/shipping_economics})
) AS controls (report, row_count, total)
