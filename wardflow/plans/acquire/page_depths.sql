-- The fewest links from the index page to each page. No shortest path is longer than the feed has pages.
WITH RECURSIVE steps AS (
    SELECT DISTINCT link.feed_id, link.url, target, pages
    FROM resolved_links AS link
    JOIN (SELECT *, count(*) OVER (PARTITION BY feed_id) AS pages FROM current_pages) AS page
        ON page.feed_id = link.feed_id AND page.url = split_part(target, '#', 1)
), walks (feed_id, page_url, depth) AS (
    SELECT feed_id, url, 0 FROM current_pages JOIN feeds USING (feed_id) WHERE url = index_url
    UNION
    SELECT feed_id, split_part(target, '#', 1), depth + 1
    FROM walks JOIN steps USING (feed_id)
    WHERE url = page_url AND depth < pages
)
SELECT feed_id, page_url, depth, coalesce(links, 0) AS csv_links,
       (feed_id, page_url) IN (SELECT (feed_id, page_url) FROM year_pages) AS is_year_page
FROM (SELECT feed_id, page_url, min(depth) AS depth FROM walks GROUP BY ALL)
LEFT JOIN (SELECT feed_id, page_url, count(*) AS links FROM csv_links GROUP BY ALL) USING (feed_id, page_url)
