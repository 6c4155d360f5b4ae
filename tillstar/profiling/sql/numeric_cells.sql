-- Every non-null number of the export, with its column and its row's category.
UNPIVOT (SELECT category, COLUMNS('^(customer_id|age|purchase_amount|review_rating|previous_purchases)$')::DOUBLE
         FROM raw_purchases)
ON COLUMNS(* EXCLUDE category) INTO NAME column_name VALUE number
