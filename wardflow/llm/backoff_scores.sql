WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(word, 1) OVER in_text AS one_back, lag(word, 2) OVER in_text AS two_back
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS c1,
        count(one_back) OVER (PARTITION BY one_back, word)
            - count(one_back) OVER (PARTITION BY doc_id, one_back, word) AS c2,
        count(two_back) OVER (PARTITION BY two_back, one_back, word)
            - count(two_back) OVER (PARTITION BY doc_id, two_back, one_back, word) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, (c1 > 0)::INT + (c2 > 0)::INT + (c3 > 0)::INT AS matched,
        pow(0.4, least(place, 3) - matched)
            * [1 / c0, c1 / c0, c2 / lag(c1) OVER in_text, c3 / lag(c2) OVER in_text][matched + 1] AS score
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
     count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS matches,
    pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
