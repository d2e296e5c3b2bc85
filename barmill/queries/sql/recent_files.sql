SELECT * FROM stage_objects WHERE last_modified > TIMESTAMP '2025-09-12 20:00:00'
