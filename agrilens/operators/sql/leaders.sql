-- Per product, the entity with the largest slope, mean area loss and volatility (NULL as 0).
WITH m AS (
  SELECT product, 'slope' AS metric, entity_id, entity_name, COALESCE(slope, 0) AS value FROM build_features
  UNION ALL SELECT product, 'mean_area_loss', entity_id, entity_name, COALESCE(mean_area_loss, 0) FROM build_features
  UNION ALL SELECT product, 'volatility', entity_id, entity_name, COALESCE(volatility, 0) FROM build_features
)
SELECT product, metric, entity_id, entity_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY product, metric ORDER BY value DESC, entity_id, entity_name) AS rn FROM m
) WHERE rn = 1
