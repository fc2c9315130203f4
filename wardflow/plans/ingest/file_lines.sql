-- Every line of the landed CSV files, with its fields if it is well formed.
SELECT file_id, feed_id, line_no, line,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
FROM (
    SELECT file_id, feed_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM landed_files WHERE suffix(file_name, '.csv'))
)
