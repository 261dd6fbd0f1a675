WITH words AS (
    SELECT ['الأول', 'الثاني', 'الثالث', 'الرابع', 'الخامس', 'السادس', 'السابع', 'الثامن', 'التاسع', 'العاشر'] AS units,
        ['العشرون', 'الثلاثون', 'الأربعون', 'الخمسون', 'الستون', 'السبعون', 'الثمانون', 'التسعون'] AS tens
), below_hundred AS (
    SELECT n, CASE
        WHEN n <= 10 THEN units[n]
        WHEN n % 10 = 0 THEN tens[n // 10 - 1]
        ELSE if(n % 10 = 1, 'الحادي', units[n % 10]) || if(n < 20, ' عشر', ' و' || tens[n // 10 - 1])
    END AS ordinal
    FROM (SELECT *, unnest(range(1, 100)) AS n FROM words)
), titles AS (
    SELECT n, 'الفصل ' || ordinal AS title FROM below_hundred
)
SELECT CAST(n AS INTEGER) AS chapter_number, title AS title_prefix, count(chapter_id) AS n_chapters
FROM titles LEFT JOIN chapters c ON c.title_ar = title OR starts_with(c.title_ar, title || ':')
GROUP BY n, title
