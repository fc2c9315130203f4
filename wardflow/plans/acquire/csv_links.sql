-- Every link that ends in .csv.
SELECT feed_id, url AS page_url, (row_number() OVER (PARTITION BY feed_id, url ORDER BY position))::INTEGER AS link_no,
       target AS csv_url, string_split(target, '/')[-1] AS file_name
FROM resolved_links
WHERE suffix(lower(href), '.csv')
