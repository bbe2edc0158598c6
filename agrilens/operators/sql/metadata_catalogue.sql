-- One row: sorted products, ascending years, number of (entity_id, entity_name) pairs.
SELECT list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)) AS products,
       list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)) AS years,
       (SELECT count(*) FROM (SELECT DISTINCT entity_id, entity_name FROM build_panel
                              WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL))::BIGINT AS entity_count
FROM build_panel
