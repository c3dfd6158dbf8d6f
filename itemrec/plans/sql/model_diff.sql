-- Neighbours added and removed between each movie's last two lists.
WITH pv AS (SELECT item_id, version, max(top_items) AS top_items FROM model_cells GROUP BY ALL), r AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY version DESC) AS n FROM pv
), two AS (
    SELECT item_id, max(CASE WHEN n = 1 THEN top_items END) AS cur, max(CASE WHEN n = 2 THEN top_items END) AS prev
    FROM r WHERE n <= 2 GROUP BY item_id HAVING count(*) = 2
), ids AS (
    SELECT item_id, list_filter(list_transform(cur, lambda e: e.item_id), lambda x: x IS NOT NULL) AS c,
           list_filter(list_transform(prev, lambda e: e.item_id), lambda x: x IS NOT NULL) AS p FROM two
)
SELECT item_id, list_sort(list_distinct(list_filter(c, lambda x: NOT list_contains(p, x)))) AS added,
       list_sort(list_distinct(list_filter(p, lambda x: NOT list_contains(c, x)))) AS removed FROM ids
