SELECT row_number() OVER (ORDER BY min(source_row)) AS product_id, item_purchased AS item_name, category
FROM (${warehouse/first_rows})
GROUP BY item_purchased, category
