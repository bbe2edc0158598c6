-- Entity codes that appear under two or more names in the panel.
SELECT entity_id, list_sort(list(DISTINCT entity_name)) AS names, min(year) AS first_year, max(year) AS last_year,
       count(*)::BIGINT AS panel_rows
FROM build_panel WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(DISTINCT entity_name) >= 2
