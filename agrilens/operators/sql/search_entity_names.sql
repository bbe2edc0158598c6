-- Panel rows of 2020 whose name contains 'Nova'.
SELECT * FROM build_panel WHERE regexp_matches(entity_name, 'Nova') AND year = 2020
