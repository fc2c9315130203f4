-- Attendances by department type and booking status.
SELECT * EXCLUDE (row_id)
FROM attendance_cells
