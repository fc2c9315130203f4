-- The links of each page, in order. This covers ordinary markup and URLs; odd ones have tests of their own.
WITH anchors AS (
    SELECT feed_id, url, regexp_extract_all(
               regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'),
               '(?i)<a(?:\s[^>]*)?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1) AS found
    FROM current_pages
), joined AS (
    SELECT feed_id, url, position, replace(trim(written, '"'''), '&amp;', '&') AS href,
           CASE WHEN regexp_matches(href, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN href
                WHEN href LIKE '//%' THEN split_part(url, '/', 1) || href
                WHEN href LIKE '/%' THEN regexp_extract(url, '^[^/]*//[^/]*') || href
                WHEN href LIKE '?%' THEN split_part(url, '?', 1) || href
                WHEN href LIKE '#%' OR href = '' THEN url || href
                ELSE regexp_extract(url, '^[^?#]*/') || href END AS dotted
    FROM (SELECT *, unnest(found) AS written, generate_subscripts(found, 1) AS position FROM anchors)
)
SELECT feed_id, url, position, href,
       list_reduce(string_split(dotted, '/'), lambda path, segment:
           CASE segment WHEN '.' THEN path WHEN '..' THEN regexp_replace(path, '([^/])/[^/]*$', '\1')
                        ELSE path || '/' || segment END) AS target
FROM joined
