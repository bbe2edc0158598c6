-- Premium rate and worst loss of insuring 70 % of each series' median yield.
WITH y AS (
  SELECT product, entity_id, entity_name, year, 1000 * quantity / planted_area AS amount,
         median(1000 * quantity / planted_area) OVER (PARTITION BY product, entity_id, entity_name) AS expected
  FROM build_panel WHERE planted_area > 0 AND quantity IS NOT NULL
), losses AS (
  SELECT *, CASE WHEN expected > 0 THEN greatest(0.0, least(1.0, 1 - amount / (0.7 * expected))) END AS loss FROM y
)
SELECT product, entity_id, entity_name, count(*)::BIGINT AS years, any_value(expected) AS expected_yield,
       avg(loss) AS premium_rate, max(loss) AS worst_loss,
       CASE WHEN max(loss) > 0 THEN arg_max(year, (loss, year)) END AS worst_year
FROM losses GROUP BY product, entity_id, entity_name
