WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY law_id ORDER BY version_number, law_version_id) AS step
    FROM law_versions
), placed AS (
    SELECT v.law_id, v.step, v.law_version_id, v.collected_at, k.article_id, k.content_hash,
        c.title_ar AS chapter_title, a.title_ar AS article_title
    FROM article_versions k
    JOIN ordered v ON v.law_version_id = k.law_version_id
    JOIN articles a ON a.article_id = k.article_id
    JOIN chapters c ON c.chapter_id = a.chapter_id
    QUALIFY row_number() OVER (
        PARTITION BY v.law_version_id, c.title_ar, a.title_ar ORDER BY k.article_version_id DESC
    ) = 1
), seen AS (
    SELECT *, lag(step) OVER wording AS last_step, lag(article_id) OVER wording AS last_article_id
    FROM placed
    WHERE content_hash IS NOT NULL
    WINDOW wording AS (PARTITION BY law_id, chapter_title, article_title, content_hash ORDER BY step)
)
SELECT s.law_version_id, s.article_id, s.law_id, s.chapter_title, s.article_title,
    w.law_version_id AS withdrawn_version_id, s.step - w.step AS n_versions_away,
    s.collected_at - w.collected_at AS days_away, s.article_id = s.last_article_id AS is_same_revision
FROM seen s
JOIN ordered w ON w.law_id = s.law_id AND w.step = s.last_step + 1
WHERE s.step > w.step
