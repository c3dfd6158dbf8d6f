-- Re-rated cells: versions, first and current rating.
WITH pv AS (
    SELECT user_id, item_id, version, max(rating) AS rating FROM rating_cells WHERE isfinite(rating) GROUP BY ALL
)
SELECT user_id, item_id, count(*) AS n_versions, arg_min(rating, version) AS first_rating,
       arg_max(rating, version) AS current_rating
FROM pv GROUP BY user_id, item_id HAVING count(*) >= 2
