-- Feature rows with volatility and mean area loss NULL as 0, and the product maxima and means.
WITH f AS (
  SELECT entity_id, entity_name, product, mean_quantity, median_yield,
         COALESCE(volatility, 0.0) AS volatility, COALESCE(mean_area_loss, 0.0) AS mean_area_loss
  FROM build_features
), s AS (
  SELECT product, max(volatility) AS vmax, max(mean_area_loss) AS lmax,
         avg(volatility) AS vmean, avg(mean_area_loss) AS lmean
  FROM f GROUP BY product
)
SELECT f.*, s.vmax, s.lmax, s.vmean, s.lmean,
       (f.volatility / CASE WHEN s.vmax > 0 THEN s.vmax ELSE 1 END
        + f.mean_area_loss / CASE WHEN s.lmax > 0 THEN s.lmax ELSE 1 END) / 2 AS risk_score,
       CASE WHEN f.volatility > s.vmean AND f.mean_area_loss > s.lmean THEN 'high_both'
            WHEN f.volatility > s.vmean THEN 'high_volatility'
            WHEN f.mean_area_loss > s.lmean THEN 'high_loss' ELSE 'low_both' END AS quadrant
FROM f JOIN s USING (product)
