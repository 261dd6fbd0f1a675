WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY law_id ORDER BY version_number, law_version_id) AS step
    FROM law_versions
), placed AS (
    SELECT v.law_id, v.step, v.law_version_id, k.article_version_id, k.article_id, k.content_hash,
        c.title_ar AS chapter_title, a.title_ar AS article_title
    FROM article_versions k
    JOIN ordered v ON v.law_version_id = k.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
    QUALIFY row_number() OVER (
        PARTITION BY v.law_version_id, c.title_ar, a.title_ar ORDER BY k.article_version_id DESC
    ) = 1
), islands AS (
    SELECT *, step - row_number() OVER (
        PARTITION BY law_id, chapter_title, article_title, content_hash ORDER BY step
    ) AS island
    FROM placed
), runs AS (
    SELECT law_id, chapter_title, article_title, content_hash, island, count(*) AS n_versions,
        arg_min(article_version_id, step) AS first_link_id, min(step) AS first_step, max(step) AS last_step
    FROM islands GROUP BY ALL
)
SELECT first_link_id, r.law_id, chapter_title, article_title, content_hash, n_versions,
    opening.collected_at AS valid_from, closing.collected_at AS valid_to
FROM runs r
JOIN ordered opening ON opening.law_id = r.law_id AND opening.step = r.first_step
LEFT JOIN ordered closing ON closing.law_id = r.law_id AND closing.step = r.last_step + 1
