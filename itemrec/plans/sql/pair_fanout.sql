-- Pair rows training forms and the heaviest user.
WITH cur AS (
    SELECT user_id, item_id, max(struct_pack(v := version, r := rating)).r AS rating, max(version) AS version
    FROM rating_cells WHERE isfinite(rating) GROUP BY user_id, item_id
), d AS (SELECT user_id, count(*) AS d FROM cur GROUP BY user_id)
SELECT count(*) AS n_users, sum(d) AS n_ratings, sum(d * (d - 1) // 2) AS n_pair_rows,
       max(d * (d - 1) // 2) AS max_user_pairs, arg_min(user_id, (-(d * (d - 1) // 2), user_id)) AS heaviest_user_id
FROM d
