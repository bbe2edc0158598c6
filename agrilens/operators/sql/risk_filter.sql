-- Feature rows with volatility and loss inside the default ranges (lower bounds 0, no upper bound).
SELECT entity_id, entity_name, product, volatility, mean_area_loss FROM risk_inputs
WHERE volatility >= 0 AND mean_area_loss >= 0
