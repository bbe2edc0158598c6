-- Risk quadrant of every feature row.
SELECT entity_id, entity_name, product, volatility, mean_area_loss, quadrant FROM risk_inputs
