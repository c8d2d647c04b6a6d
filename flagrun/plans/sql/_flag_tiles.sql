-- helper view: pixel centre of each colour's flag tile per map, the last in row-major order
WITH cells AS (
  SELECT map_id, r.i - 1 AS row_ix, c.j - 1 AS col_ix, tiles[r.i][c.j] AS tile
  FROM arenas, range(1, len(tiles) + 1) r(i), range(1, len(tiles[r.i]) + 1) c(j)
)
SELECT map_id, CASE WHEN tile = 40 THEN 'blue' ELSE 'red' END AS colour,
       arg_max(col_ix, row_ix * 1000000 + col_ix) * 40 + 20 AS x,
       max(row_ix) * 40 + 20 AS y
FROM cells WHERE tile IN (30, 40) GROUP BY map_id, tile
