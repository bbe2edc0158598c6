-- Per product, the 10 entities with the largest slope.
SELECT * FROM (
  SELECT product, row_number() OVER (PARTITION BY product ORDER BY slope DESC, entity_id, entity_name)::BIGINT AS position,
         entity_id, entity_name, slope
  FROM build_features) WHERE position <= 10
