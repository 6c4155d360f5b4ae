-- The export's rows with the quartile group of their age.
SELECT raw_purchases.*,
       CASE WHEN age <= edges[1] THEN 'Young Adult'
            WHEN age <= edges[2] THEN 'Adult'
            WHEN age <= edges[3] THEN 'Middle-aged'
            WHEN age > edges[3] THEN 'Senior' END AS quartile_group
FROM raw_purchases
JOIN (SELECT source_row, quantile_cont(age, [0.25, 0.5, 0.75]) OVER () AS edges FROM raw_purchases) USING (source_row)
