-- The last link to each fiscal year on each feed's index page.
SELECT feed_id,
       try_cast(regexp_extract(href, 'ae-attendances-and-emergency-admissions-([0-9]{4})-[0-9]{2}', 1) AS INTEGER)
           AS fiscal_year,
       arg_max(target, position) AS page_url
FROM resolved_links JOIN feeds USING (feed_id)
WHERE url = index_url AND fiscal_year IS NOT NULL
GROUP BY ALL
