-- Movies whose newest title version holds two or more distinct titles.
WITH top AS (SELECT item_id, max(version) AS version FROM title_cells GROUP BY item_id)
SELECT item_id, count(DISTINCT title) AS n_titles, list_sort(list(DISTINCT title)) AS titles
FROM title_cells JOIN top USING (item_id, version) GROUP BY item_id HAVING count(DISTINCT title) >= 2
