-- Rating writes that landed after a newer version of the same cell.
SELECT DISTINCT r.user_id, r.item_id, r.rating, r.version, r.ingested_at
FROM rating_cells r
WHERE EXISTS (
    SELECT 1 FROM rating_cells s
    WHERE s.user_id = r.user_id AND s.item_id = r.item_id AND s.version > r.version AND s.ingested_at < r.ingested_at
)
