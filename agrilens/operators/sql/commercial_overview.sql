-- Per (product, year): total in millions of tonnes, producers and the top producer.
WITH r AS (SELECT * FROM production_ranking WHERE position = 1),
t AS (SELECT product, year, sum(COALESCE(quantity, 0)) / 1e6 AS total_mt,
             count(*) FILTER (WHERE quantity > 0)::BIGINT AS producers
      FROM build_panel GROUP BY product, year)
SELECT t.product, t.year, t.total_mt, t.producers, r.entity_id AS leader_entity_id,
       r.entity_name AS leader_entity_name, r.metric_value AS leader_quantity
FROM t JOIN r USING (product, year)
