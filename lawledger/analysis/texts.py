"""Text assembly and full-text search for the laws stored at `path`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log,
    row_number,
    size,
    sort_array,
    struct,
)

from lawledger.functions.expressions import typed_literal
from lawledger.functions.ordinals import ARTICLE_NUMBERING
from lawledger.functions.text import words
from lawledger.history.versions import (
    get_current_laws,
    current_versions,
    get_versions_in_force,
    with_articles,
)
from lawledger.operators.frames import compute_once, create_local_df
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.tables import Tables, open_tables

EXAMPLE_SEARCHES = ("رخصة", "غرامة تفتيش", "رسوم سجل عقد")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def assemble_texts(versions: DataFrame, history: Tables) -> DataFrame:
    """Add n_articles and full_text, concatenated in article order, to `versions`.

    A version's articles come from a single page, which bounds the size of each collected list.
    """
    article_number = coalesce(
        ARTICLE_NUMBERING.number_of_title(col("title_ar")),
        lit(ARTICLE_NUMBERING.highest + 1),
    )
    section = expr(
        r"concat(coalesce(title_ar, ''), '\n', coalesce(content_ar, '')) as text"
    )
    texts = (
        with_articles(
            versions.select("law_version_id"), history, "title_ar", "content_ar"
        )
        .groupBy("law_version_id")
        .agg(
            sort_array(
                collect_list(struct(article_number, "article_id", section))
            ).text.alias("sections")
        )
    )
    return versions.join(texts, "law_version_id", "left").selectExpr(
        *versions.columns,
        "bigint(coalesce(array_size(sections), 0)) as n_articles",
        r"concat_ws('\n\n', sections) as full_text",
    )


def consolidated_text(spark: SparkSession, path: str) -> DataFrame:
    """Return each regulation's current text, assembled from its article revisions."""
    history = open_tables(spark, path)
    return assemble_texts(
        get_current_laws(history).select("law_id", "law_version_id"), history
    )


def text_in_force(
    spark: SparkSession, path: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Return the text of each regulation in force on `as_of`, using only data known on that date."""
    history = open_tables(spark, path)
    in_force = get_versions_in_force(history["law_versions"], [as_of]).join(
        history["laws"], "law_id", "left_semi"
    )
    return assemble_texts(
        in_force.select("law_id", "law_version_id", "effective_date"), history
    )


def article_search(
    spark: SparkSession,
    path: str,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
    top: int = 20,
) -> DataFrame:
    """Return the `top` current articles by BM25 score for each search query, ignoring diacritics.

    A single scan records each article's length and query term occurrences while collecting corpus statistics.
    No index is built, and words outside the queries are never shuffled.
    """
    history = open_tables(spark, path)
    query_terms = create_local_df(
        spark,
        [{"search_text": text} for text in dict.fromkeys(searches)],
        "search_text string",
    )
    query_terms = query_terms.withColumn(
        "term", explode(array_distinct(words(col("search_text"))))
    ).collect()
    terms = sorted({row.term for row in query_terms})

    current_links = history["article_versions"].join(
        current_versions(history["law_versions"]), "law_version_id"
    )
    corpus = history["articles"].join(
        current_links.select("article_id").distinct(), "article_id", "left_semi"
    )
    hits = F.filter("words", lambda word: word.isin(terms)).alias("hits")
    articles, corpus_stats = materialize_with_metrics(
        compute_once(corpus, words=words(col("content_ar"))).select(
            "article_id", size("words").alias("length"), hits
        ),
        mean_length=coalesce(avg("length"), lit(1.0)),
        **{f"having_{term}": count_if(array_contains("hits", term)) for term in terms},
    )
    queries = typed_literal(
        [
            {**row.asDict(), "having": corpus_stats[f"having_{row.term}"]}
            for row in query_terms
        ],
        "array<struct<search_text:string, term:string, having:bigint>>",
    )
    term_freq = size("hits") - size(array_remove("hits", col("term")))
    idf = log(1 + (corpus_stats["rows"] - col("having") + 0.5) / (col("having") + 0.5))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / corpus_stats["mean_length"]
    )
    scores = (
        articles.where("size(hits) > 0")
        .select("*", inline(queries))
        .where("array_contains(hits, term)")
        .groupBy("search_text", "article_id")
        .agg(
            F.sum(idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)).alias(
                "score"
            )
        )
    )
    # Filtering on rank lets Spark keep only each task's top rows per query before the shuffle (WindowGroupLimit).
    rank_window = Window.partitionBy("search_text").orderBy(
        F.round("score", 6).desc(), "article_id"
    )
    ranked = scores.select(
        "search_text",
        row_number().over(rank_window).alias("rank"),
        "article_id",
        "score",
    )
    return ranked.where(col("rank") <= top)
