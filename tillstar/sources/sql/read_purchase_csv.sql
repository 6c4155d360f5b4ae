WITH lines AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.0*)? *') THEN split_part(trim(cell), '.', 1) END
            FOR cell IN cells] AS integers,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN trim(cell) END
            FOR cell IN cells] AS decimals
    FROM (${sources/csv_fields})
    WHERE NOT is_header AND NOT has_surplus
)
SELECT row_number() OVER (ORDER BY file_name, line_id) AS source_row,
       file_name,
       TRY_CAST(integers[list_position(names, 'customer_id')] AS BIGINT) AS customer_id,
       TRY_CAST(integers[list_position(names, 'age')] AS INT) AS age,
       cells[list_position(names, 'gender')] AS gender,
       cells[list_position(names, 'item_purchased')] AS item_purchased,
       cells[list_position(names, 'category')] AS category,
       TRY_CAST(decimals[list_position(names, 'purchase_amount')] AS DECIMAL(10, 2)) AS purchase_amount,
       cells[list_position(names, 'location')] AS location,
       cells[list_position(names, 'size')] AS size,
       cells[list_position(names, 'color')] AS color,
       cells[list_position(names, 'season')] AS season,
       TRY_CAST(decimals[list_position(names, 'review_rating')] AS DOUBLE) AS review_rating,
       cells[list_position(names, 'subscription_status')] AS subscription_status,
       cells[list_position(names, 'shipping_type')] AS shipping_type,
       cells[list_position(names, 'discount_applied')] AS discount_applied,
       cells[list_position(names, 'promo_code_used')] AS promo_code_used,
       TRY_CAST(integers[list_position(names, 'previous_purchases')] AS INT) AS previous_purchases,
       cells[list_position(names, 'payment_method')] AS payment_method,
       cells[list_position(names, 'frequency_of_purchases')] AS frequency_of_purchases
FROM lines
