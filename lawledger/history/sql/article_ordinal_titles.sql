WITH words AS (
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
)
SELECT CAST(n AS INTEGER) AS article_number, title AS title_ar, count(article_id) AS n_revisions
FROM titles LEFT JOIN articles a ON a.title_ar = title
GROUP BY n, title
