-- How many current lists name each movie, with mean and largest similarity.
WITH mdl AS (
    SELECT item_id, max(struct_pack(v := version, l := top_items)).l AS top_items FROM model_cells GROUP BY item_id
), ent AS (
    SELECT item_id, e.item_id AS neighbor_id, e.similarity AS similarity
    FROM (SELECT item_id, unnest(top_items) AS e FROM mdl)
    WHERE e IS NOT NULL AND e.item_id IS NOT NULL AND e.similarity IS NOT NULL
), links AS (SELECT item_id, neighbor_id, max(similarity) AS similarity FROM ent GROUP BY ALL)
SELECT neighbor_id, count(*) AS n_lists, round(avg(similarity), 9) AS mean_similarity, max(similarity) AS max_similarity
FROM links GROUP BY neighbor_id
