-- The month named at the start of each CSV file's second line.
SELECT file_id, feed_id, file_name,
       CASE WHEN len(pieces) = 3 AND regexp_full_match(pieces[3], '[1-9][0-9]{3}') THEN make_date(
           try_cast(pieces[3] AS INTEGER),
           list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                          'september', 'october', 'november', 'december'], lower(pieces[2])),
           1) END AS period_date,
       year(period_date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year
FROM (SELECT *, string_split(split_part(regexp_split_to_array(csv_text, '\r?\n')[2], ',', 1), '-') AS pieces
      FROM landed_files)
WHERE suffix(file_name, '.csv')
