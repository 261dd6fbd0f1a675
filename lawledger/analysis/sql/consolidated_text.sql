WITH current_versions AS (
    SELECT * FROM law_versions
    QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY version_number DESC, law_version_id DESC) = 1
), current_articles AS (
    SELECT DISTINCT v.law_id, v.effective_date, a.article_id, a.title_ar, a.content_ar
    FROM current_versions v
    JOIN laws l ON l.law_id = v.law_id
    JOIN article_versions k ON k.law_version_id = v.law_version_id
    JOIN articles a ON a.article_id = k.article_id
), words AS (
    SELECT ['الأولى', 'الثانية', 'الثالثة', 'الرابعة', 'الخامسة', 'السادسة', 'السابعة', 'الثامنة', 'التاسعة', 'العاشرة'] AS units,
        ['العشرون', 'الثلاثون', 'الأربعون', 'الخمسون', 'الستون', 'السبعون', 'الثمانون', 'التسعون'] AS tens,
        ['المائة', 'المائتان', 'الثلاثمائة', 'الأربعمائة', 'الخمسمائة', 'الستمائة', 'السبعمائة', 'الثمانمائة', 'التسعمائة'] AS hundreds
), below_hundred AS (
    SELECT n, CASE
        WHEN n <= 10 THEN units[n]
        WHEN n % 10 = 0 THEN tens[n // 10 - 1]
        ELSE if(n % 10 = 1, 'الحادية', units[n % 10]) || if(n < 20, ' عشرة', ' و' || tens[n // 10 - 1])
    END AS ordinal
    FROM (SELECT *, unnest(range(1, 100)) AS n FROM words)
), titles AS (
    SELECT n, 'المادة ' || concat_ws(' بعد ', b.ordinal, hundreds[n // 100]) AS title
    FROM (SELECT *, unnest(range(1, 1000)) AS n FROM words)
    LEFT JOIN (SELECT n AS rest, ordinal FROM below_hundred) b ON b.rest = n % 100
), texts AS (
    SELECT law_id, count(*) AS n_articles,
        string_agg(concat(title_ar, chr(10), content_ar), chr(10) || chr(10) ORDER BY n NULLS LAST, article_id) AS text
    FROM current_articles LEFT JOIN titles ON title = title_ar
    GROUP BY 1
)
SELECT law_id, law_version_id, coalesce(n_articles, 0) AS n_articles, coalesce(text, '') AS full_text
FROM current_versions SEMI JOIN laws USING (law_id) LEFT JOIN texts USING (law_id)
