-- Every cell (x, y) of every grid, with the grid's geometry.
SELECT g.grid_id, g.level, CAST(c.x AS INTEGER) AS x, CAST(r.y AS INTEGER) AS y,
       g.lon0, g.lat0, g.dx, g.dy, g.n_cols, g.n_rows
FROM grids g, range(g.n_cols) c(x), range(g.n_rows) r(y)
