-- The fiscal years that each feed's run arguments ask for.
WITH ranges AS (
    SELECT feed_id, if(all_years, 2018, coalesce(nullif(from_year, 0), latest)) AS first_year,
           if(all_years, latest, coalesce(nullif(to_year, 0), first_year)) AS last_year
    FROM feeds JOIN (SELECT feed_id, max(fiscal_year) AS latest FROM year_pages GROUP BY ALL) USING (feed_id)
)
SELECT feed_id, fiscal_year::INTEGER AS fiscal_year,
       fiscal_year || '-' || right((fiscal_year + 1)::VARCHAR, 2) AS label, page_url
FROM ranges JOIN range(1000, 9999) AS years (fiscal_year) ON fiscal_year BETWEEN first_year AND last_year
LEFT JOIN year_pages USING (feed_id, fiscal_year)
