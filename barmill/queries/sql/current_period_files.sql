SELECT file_key, regexp_matches(file_key, '_2025[-_]09[^/]*$') AS names_month
FROM stage_objects
WHERE contains(file_key, '2025') AND contains(file_key, '09')
