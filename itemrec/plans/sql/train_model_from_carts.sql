-- Each movie's 50 nearest by shared carts over the geometric mean of the carts of both.
WITH c AS (SELECT DISTINCT cart_id, item_id FROM cart_lines),
n AS (SELECT item_id, count(*) AS n FROM c GROUP BY item_id),
p AS (
    SELECT a.item_id AS i, b.item_id AS j, count(*) AS n_both
    FROM c a JOIN c b ON a.cart_id = b.cart_id AND a.item_id <> b.item_id GROUP BY ALL
), s AS (
    SELECT i, j, round(n_both / sqrt(ni.n * nj.n), 9) AS sim FROM p JOIN n ni ON ni.item_id = i JOIN n nj ON nj.item_id = j
), r AS (
    SELECT *, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j DESC) AS rk FROM s WHERE sim > 0
)
SELECT i AS item_id, list(struct_pack(item_id := j, similarity := sim) ORDER BY rk) AS top_items FROM r WHERE rk <= 50 GROUP BY i
