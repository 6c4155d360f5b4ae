WITH purchases AS (FROM raw_purchases)
${preparation/derived_features}
