-- The columns of each feed's folder, and the narrowest type that fits their values.
WITH named AS (SELECT file_id, feed_id, header, unnest(list_distinct(header)) AS column_name FROM file_headers),
cells AS (
    SELECT file_id, feed_id, column_name,
           if(line_no > 1 AND len(fields) = len(header), nullif(fields[list_position(header, column_name)], ''), NULL)
               AS value
    FROM named JOIN file_lines USING (file_id, feed_id)
    WHERE column_name != ''
)
SELECT feed_id, column_name, folder, count(DISTINCT file_id) AS files, count(value) AS filled_values,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells JOIN feeds USING (feed_id)
GROUP BY ALL
