"""Links between law versions and article revisions, and the key that identifies an article across versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from lawledger.operators.ordered import along, max_preceding_by_range

# Across revisions, an article is identified by its law and these two titles.
ARTICLE_KEY = ("chapter_title", "article_title")


def get_article_keys(
    articles: DataFrame, chapters: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return article_id, law_id, ARTICLE_KEY and any extra `columns` for revisions whose chapter exists."""
    revisions = articles.select(
        "article_id", "chapter_id", col("title_ar").alias("article_title"), *columns
    )
    chapter_keys = chapters.select(
        "chapter_id", "law_id", col("title_ar").alias("chapter_title")
    )
    return revisions.join(chapter_keys, "chapter_id").drop("chapter_id")


def appearance_struct(*columns: str) -> Column:
    """Build a struct with a link's content_hash and extra `columns` whose max is the article's latest appearance."""
    return struct("version_number", "article_version_id", "content_hash", *columns)


def with_previous_appearance(
    links: DataFrame,
    *columns: str,
    may_repeat: bool = True,
    numbers: DataFrame | None = None
) -> DataFrame:
    """Add a `last` column with the `appearance_struct` of the article's previous link, or null if there is none.

    The previous link has the same law_id and ARTICLE_KEY and the highest earlier version_number, with ties broken by
    the highest article_version_id. Set `may_repeat=False` to save a pass if each article is known to have few links
    per version number. Also passing `numbers` (every law_id and version_number in `links`) saves most of another.
    """
    tiebreaker = "article_version_id" if may_repeat else None
    return along(
        links,
        ["law_id", *ARTICLE_KEY],
        "version_number",
        tiebreaker,
        numbers,
        last=max_preceding_by_range(appearance_struct(*columns)),
    )


def flag_changes(
    links: DataFrame,
    flag_column: str,
    may_repeat: bool = True,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """Flag links whose content_hash differs from the previous appearance. First appearances are not flagged."""
    with_previous = with_previous_appearance(
        links, may_repeat=may_repeat, numbers=numbers
    )
    return with_previous.withColumn(
        flag_column, expr("coalesce(last.content_hash != content_hash, false)")
    ).drop("last")
