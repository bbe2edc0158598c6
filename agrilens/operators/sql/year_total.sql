-- Millions of tonnes per (crop-list product, panel year), 0 where nothing was reported.
WITH grid AS (
  SELECT c.product, y.year FROM (SELECT DISTINCT product FROM crop_codes) c,
       (SELECT DISTINCT year FROM build_panel WHERE year IS NOT NULL) y
), t AS (
  SELECT product, year, sum(COALESCE(quantity, 0)) AS s, count(*) AS n FROM build_panel GROUP BY product, year
)
SELECT g.product, g.year, COALESCE(t.s, 0) / 1e6 AS total_mt, COALESCE(t.n, 0)::BIGINT AS rows
FROM grid g LEFT JOIN t USING (product, year)
