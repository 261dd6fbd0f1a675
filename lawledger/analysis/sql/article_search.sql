WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), corpus AS (
    SELECT article_id, regexp_extract_all(
        regexp_replace(coalesce(content_ar, ''), '[\x{610}-\x{61A}\x{64B}-\x{65F}\x{670}\x{6D6}-\x{6ED}]', '', 'g'),
        '\pL+'
    ) AS words
    FROM articles
    WHERE article_id IN (SELECT article_id FROM article_versions JOIN current_versions USING (law_version_id))
), terms AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS term
    FROM (VALUES ('رخصة'), ('غرامة تفتيش'), ('رسوم سجل عقد')) searches (search_text)
), frequencies AS (
    SELECT article_id, length, term, CAST(count(*) AS DOUBLE) AS f, CAST(count(*) OVER (PARTITION BY term) AS DOUBLE) AS n
    FROM (SELECT article_id, len(words) AS length, unnest(words) AS term FROM corpus)
    GROUP BY 1, 2, 3
), scores AS (
    SELECT search_text, article_id, sum(
        ln(1 + ((SELECT count(*) FROM corpus) - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM corpus)))
    ) AS score
    FROM frequencies JOIN terms USING (term)
    GROUP BY 1, 2
)
SELECT search_text,
    CAST(row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, article_id) AS INTEGER) AS rank,
    article_id, score
FROM scores QUALIFY rank <= 20
