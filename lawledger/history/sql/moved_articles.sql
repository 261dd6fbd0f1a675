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
), single AS (
    SELECT * FROM placed QUALIFY count(*) OVER (PARTITION BY law_version_id, content_hash) = 1
)
SELECT n.law_version_id, n.content_hash, n.law_id, o.chapter_title AS from_chapter, o.article_title AS from_title,
    n.chapter_title AS to_chapter, n.article_title AS to_title,
    CASE WHEN from_chapter = to_chapter THEN 'renumbered'
        WHEN from_title IS NOT DISTINCT FROM to_title THEN 'rechaptered' ELSE 'both' END AS move_kind
FROM single n JOIN single o ON o.law_id = n.law_id AND o.step + 1 = n.step AND o.content_hash = n.content_hash
WHERE from_chapter <> to_chapter OR from_title IS DISTINCT FROM to_title
