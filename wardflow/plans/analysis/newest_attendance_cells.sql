-- The attendances fact of the newest versions only.
SELECT DISTINCT *
FROM attendance_cells SEMI JOIN newest_versions USING (row_id)
