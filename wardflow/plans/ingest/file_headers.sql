-- The lower-cased header names of each CSV file; null if its header is malformed.
SELECT file_id, feed_id, list_transform(
           fields, lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header
FROM file_lines
WHERE line_no = 1
