-- Each panel row's share of its (product, year) total quantity.
SELECT product, year, entity_id, entity_name, quantity,
       COALESCE(quantity / NULLIF(sum(quantity) OVER (PARTITION BY product, year), 0), 0.0) AS share
FROM build_panel
