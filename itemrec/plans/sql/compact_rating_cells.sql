-- One row per cell: greatest version, greater rating, then earliest arrival.
SELECT user_id, item_id, arg_min(rating, (-version, -rating, ingested_at)) AS rating,
       max(version) AS version, arg_min(ingested_at, (-version, -rating, ingested_at)) AS ingested_at
FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
