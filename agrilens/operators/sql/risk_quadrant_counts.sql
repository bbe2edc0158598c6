-- Entities per product and quadrant (all four present), with the splitting means.
WITH q AS (SELECT * FROM (VALUES ('high_both'), ('high_volatility'), ('high_loss'), ('low_both')) t(quadrant)),
p AS (SELECT DISTINCT product, vmean, lmean FROM risk_inputs)
SELECT p.product, q.quadrant,
       (SELECT count(*) FROM risk_inputs r WHERE r.product = p.product AND r.quadrant = q.quadrant)::BIGINT AS entities,
       p.vmean AS mean_volatility, p.lmean AS mean_loss
FROM p, q
