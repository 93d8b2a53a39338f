-- uses: seasonal_cube, season_windows
-- Trend of biomass, and the same beside rainfall, by first taking the line in time (or rain) out of both.
WITH c AS (
  SELECT c.grid_id, c.x, c.y, c.season, CAST(c.year AS DOUBLE) AS t, c.agbp AS b, c.p
  FROM seasonal_cube c JOIN season_windows w USING (grid_id, x, y, year, season)
  WHERE c.agbp IS NOT NULL AND c.p IS NOT NULL AND w.start_index <> 255 AND w.end_index <> 255),
lines AS (
  SELECT grid_id, x, y, season, count(*) AS n, avg(t) AS mt, avg(b) AS mb, avg(p) AS mp, regr_slope(p, t) AS p_t,
         CASE WHEN count(*) > 1 THEN regr_slope(b, t) END AS slope,
         CASE WHEN var_pop(p) > 1e-9 THEN regr_slope(t, p) END AS t_p, CASE WHEN var_pop(p) > 1e-9 THEN regr_slope(b, p) END AS b_p,
         CASE WHEN var_pop(b) > 0 AND count(*) > 2 THEN corr(b, t) END AS r
  FROM c GROUP BY ALL),
rest AS (
  SELECT l.grid_id, l.x, l.y, l.season, l.n, l.slope, l.r,
         sum((t - mt - t_p * (p - mp)) * (b - mb - b_p * (p - mp))) AS tb, sum(pow(t - mt - t_p * (p - mp), 2)) AS tt,
         sum(pow(b - mb - b_p * (p - mp), 2)) AS bb, sum(pow(p - mp - p_t * (t - mt), 2)) AS pp,
         sum((p - mp - p_t * (t - mt)) * (b - mb - l.slope * (t - mt))) AS pb, sum(pow(p - mp, 2)) AS p_all, var_pop(b) AS b_all
  FROM c JOIN lines l USING (grid_id, x, y, season) GROUP BY ALL),
fits AS (
  SELECT *, n >= 4 AND p_all > 1e-8 AND pp > 1e-10 * p_all AS ok FROM rest),
tests AS (
  SELECT f.*, which, least(abs(v.r), 1.0) AS a, v.df, v.df % 2 AS o, CAST(floor(v.df / 2) AS INTEGER) AS m
  FROM fits f, LATERAL (VALUES ('plain', f.r, f.n - 2),
                               ('adjusted', CASE WHEN ok AND b_all > 0 AND bb > 0 THEN tb / sqrt(tt * bb) END, f.n - 3)) v(which, r, df)),
p_values AS (
  SELECT *, CASE WHEN a IS NULL OR df < 1 THEN NULL
                 ELSE least(greatest(CASE WHEN o = 0 THEN 1 - a * s ELSE 1 - 2 / pi() * (asin(a) + a * sqrt(1 - a * a) * s) END, 0), 1) END AS p
  FROM (SELECT *, coalesce(list_sum(list_transform(range(m), lambda j: pow(1 - a * a, j)
                 * coalesce(list_product(list_transform(range(1, j + 1), lambda i: (2.0 * i - 1 + o) / (2.0 * i + o))), 1.0))), 0.0) AS s
        FROM tests))
SELECT grid_id, x, y, season, n, slope, max(p) FILTER (WHERE which = 'plain') AS p_value,
       CASE WHEN ok THEN tb / tt END AS adj_slope, CASE WHEN ok THEN pb / pp END AS rain_effect,
       max(p) FILTER (WHERE which = 'adjusted') AS adj_p_value
FROM p_values GROUP BY grid_id, x, y, season, n, slope, ok, tb, tt, pb, pp
