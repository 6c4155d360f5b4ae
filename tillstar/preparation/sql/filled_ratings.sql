-- The rows of a relation named export, with their category's median and their rating after both fills.
SELECT *, median(by_category) OVER () AS overall_median, coalesce(by_category, overall_median) AS filled_rating
FROM (
    SELECT *,
           CASE WHEN category IS NOT NULL THEN median(review_rating) OVER (PARTITION BY category) END
               AS category_median,
           coalesce(review_rating, category_median) AS by_category
    FROM export
)
