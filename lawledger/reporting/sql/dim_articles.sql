SELECT a.article_id, a.title_ar, a.title_en, a.content_ar, a.content_en, a.chapter_id,
    c.title_ar AS chapter_title_ar, c.title_en AS chapter_title_en, c.law_id AS regulation_id
FROM articles a JOIN chapters c ON c.chapter_id = a.chapter_id
