-- Problems of every stored list, all versions.
WITH shaped AS (
    SELECT item_id, version, top_items,
           list_filter(list_transform(top_items, lambda e: e.similarity), lambda s: s IS NOT NULL) AS sims,
           list_filter(list_transform(top_items, lambda e: e.item_id), lambda i: i IS NOT NULL) AS ids
    FROM model_cells
), found AS (
    SELECT item_id, version, unnest([
        CASE WHEN len(top_items) = 0 THEN 'empty' END,
        CASE WHEN len(top_items) > 50 THEN 'too_long' END,
        CASE WHEN list_bool_or(list_transform(top_items, lambda e: e IS NULL OR e.item_id IS NULL OR e.similarity IS NULL)) THEN 'null_entry' END,
        CASE WHEN list_bool_or(list_transform(sims, lambda s: isnan(s) OR s <= 0 OR s > 1)) THEN 'out_of_range' END,
        CASE WHEN list_contains(ids, item_id) THEN 'self' END,
        CASE WHEN len(list_distinct(ids)) < len(ids) THEN 'repeated_neighbor' END,
        CASE WHEN len(sims) > 1 AND list_bool_or(list_transform(range(2, len(sims) + 1), lambda k: sims[k] > sims[k - 1])) THEN 'unsorted' END
    ]) AS problem
    FROM shaped
)
SELECT DISTINCT item_id, version, problem FROM found WHERE problem IS NOT NULL
