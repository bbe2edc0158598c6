-- Risk score of every feature row.
SELECT entity_id, entity_name, product, volatility, mean_area_loss, risk_score FROM risk_inputs
