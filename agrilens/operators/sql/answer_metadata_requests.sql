-- The catalogue for every metadata request.
SELECT r.request_id, c.products, c.years, c.entity_count
FROM (SELECT DISTINCT request_id FROM api_requests WHERE route = '/metadata') r, metadata_catalogue c
