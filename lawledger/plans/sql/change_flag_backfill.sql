WITH links AS (
    SELECT k.*, v.version_number, dense_rank() OVER (ORDER BY c.law_id, c.title_ar, a.title_ar) AS place,
        bool_or(k.is_changed) OVER (PARTITION BY k.article_id, k.law_version_id) AS had_fact,
        sha256(regexp_replace(
            regexp_replace(coalesce(a.content_ar, ''), '[ \t]*(\r\n|\r|\n)', chr(10), 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        )) AS right_hash
    FROM article_versions k
    JOIN law_versions v ON v.law_version_id = k.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
), appearances AS (
    SELECT place, version_number, arg_max(right_hash, article_version_id) AS right_hash FROM links GROUP BY ALL
), judged AS (
    SELECT k.*, coalesce(p.right_hash <> k.right_hash, false) AS right_flag
    FROM links k ASOF LEFT JOIN appearances p ON p.place = k.place AND k.version_number > p.version_number
)
SELECT article_version_id, right_hash AS content_hash, right_flag AS is_changed,
    k.content_hash <> right_hash AS hash_corrected, k.is_changed <> right_flag AS flag_corrected,
    CASE WHEN right_flag > had_fact THEN 'added' WHEN right_flag < had_fact THEN 'withdrawn' END AS fact_action
FROM judged k
WHERE hash_corrected OR flag_corrected
