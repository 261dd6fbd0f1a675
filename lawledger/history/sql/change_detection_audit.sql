WITH links AS (
    SELECT k.*, v.version_number, dense_rank() OVER (ORDER BY c.law_id, c.title_ar, a.title_ar) AS place,
        sha256(regexp_replace(
            regexp_replace(coalesce(a.content_ar, ''), '[ \t]*(\r\n|\r|\n)', chr(10), 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        )) AS expected_hash
    FROM article_versions k
    JOIN law_versions v ON v.law_version_id = k.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
), appearances AS (
    SELECT place, version_number, arg_max(content_hash, article_version_id) AS content_hash FROM links GROUP BY ALL
)
SELECT k.article_version_id, k.expected_hash,
    coalesce(p.content_hash <> k.content_hash, false) AS expected_changed,
    k.content_hash <> k.expected_hash AS hash_wrong, k.is_changed <> expected_changed AS flag_wrong
FROM links k ASOF LEFT JOIN appearances p ON p.place = k.place AND k.version_number > p.version_number
WHERE hash_wrong OR flag_wrong
