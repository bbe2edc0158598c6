-- Panel rows plus the share of planted area not harvested, clipped at 0.
SELECT *, GREATEST(COALESCE(CASE WHEN planted_area <> 0 THEN (planted_area - harvested_area) / planted_area END, 0.0), 0.0) AS area_loss
FROM build_panel
