"""Queries over the film catalogue (table ``movies`` in a folder of tables).

Each public function takes ``(spark, root)`` — a session and the folder that
holds ``movies.parquet`` — and returns a lazy DataFrame. The cleaned
catalogue is derived from the raw table on the fly (drop incomplete rows,
fill placeholders, integer year), so every report reads the raw scan with
pushed-down filters and only the columns it needs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.functions.columns import is_missing, percent, trim_spaces
from reelkit.functions.columns import split_tags as split_tags_expr
from reelkit.operators import cleaning, profiling, ranking, similar, summaries, tags
from reelkit.sources.tables import MOVIE_SCHEMA, read_table

MOVIE_COLUMNS = [f.name for f in MOVIE_SCHEMA.fields]
#: Letter pairs that stand for a plot summary.
SUMMARY_PAIRS = 10
#: Films, about, that tell which letter pairs are common.
COUNTED_FILMS = 200_000


def _best_first():
    """Best-rated first: score, then rating count, descending; id breaks ties."""
    return [F.desc("rating_score"), F.desc("rating_count"), F.asc("movie_id")]


def raw_movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def cleaned_movies(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean(raw_movies(spark, root))


def _genre_rows(spark, root):
    return tags.explode_genres(cleaned_movies(spark, root))


def _country_rows(spark, root):
    return tags.explode_countries(cleaned_movies(spark, root))


def movie_profiles(spark: SparkSession, root: str, columns=MOVIE_COLUMNS,
                   numeric=profiling.NUMERIC_COLUMNS,
                   stats=("n", "a", "s", "lo", "hi")) -> DataFrame:
    """Raw and cleaned profiles of the catalogue, one row per stage, from one
    aggregation over one scan. Only the statistics asked for are computed:
    missing counts for ``columns``, moments and ranges for ``numeric``."""
    return profiling.stage_aggregates(raw_movies(spark, root), {
        "raw": lambda raw: (F.lit(True), {}),
        "cleaned": cleaning.cleaned_stage,
    }, columns, numeric, stats)


# ---------------------------------------------------------------- row-level

def missing_flags(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_movies(spark, root)
    return raw.select("movie_id", *[
        is_missing(f.name, f.dataType).alias(f"{f.name}_missing") for f in raw.schema.fields])


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete(raw_movies(spark, root))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_defaults(raw_movies(spark, root))


def cast_year(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cast_columns(raw_movies(spark, root))


def exclude_placeholder(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.exclude_placeholder(cleaned_movies(spark, root), "genres")


def year_range_filter(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.year_range(cleaned_movies(spark, root))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    return _genre_rows(spark, root)


def explode_countries(spark: SparkSession, root: str) -> DataFrame:
    return _country_rows(spark, root)


def preview(spark: SparkSession, root: str, n: int = 5, width: int = 40) -> DataFrame:
    """``n`` raw rows with every string cut to ``width`` characters."""
    raw = raw_movies(spark, root)
    return raw.limit(n).select(*[
        F.substring(f.name, 1, width).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name) for f in raw.schema.fields])


def clean_movies(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalogue: complete rows, placeholders filled, integer year."""
    return cleaned_movies(spark, root)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The columns the tag reports carry, selected and renamed from the
    cleaned catalogue."""
    return cleaned_movies(spark, root).select(
        "movie_id", F.col("title").alias("film"), "year",
        F.col("rating_score").alias("score"), F.col("rating_count").alias("ratings"),
        F.col("collect_count").alias("collections"))


def split_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each raw genre field with its '/'-separated pieces, empty and repeated
    pieces kept, untrimmed."""
    raw = raw_movies(spark, root)
    return raw.select("movie_id", "genres", split_tags_expr("genres").alias("pieces"))


def trim_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every genre piece of the cleaned catalogue before and after trimming
    U+0020 from its ends."""
    cleaned = cleaning.exclude_placeholder(cleaned_movies(spark, root), "genres")
    pieces = cleaned.select("movie_id", F.explode(split_tags_expr("genres")).alias("piece"))
    return pieces.select("movie_id", "piece", trim_spaces("piece").alias("genre"))


def sorted_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaned catalogue in one order: newest year first, then best
    score, then id, with later scrapes of an id (more ratings) first and the
    remaining columns breaking ties, so only identical rows tie. A
    range-partitioned sort, so the ordered output is spread over many tasks."""
    rest = ["title", "original_title", "genres", "countries", "directors", "summary"]
    return cleaned_movies(spark, root).orderBy(
        F.desc("year"), F.desc("rating_score"), F.asc("movie_id"), F.desc("rating_count"),
        F.desc_nulls_last("collect_count"), *[F.asc(c) for c in rest])


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """The missing-value profile with its share printed as a percentage with
    two decimals."""
    profile = missing_profile(spark, root)
    return profile.select("stage", "column_name", "missing", "total",
                          percent("ratio").alias("share"))


# ---------------------------------------------------------------- profiles

def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_movies(spark, root)
    return profiling.cleaning_audit(raw, cleaning.complete_row(raw))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    wide = movie_profiles(spark, root, numeric=())
    return profiling.missing_rows(wide, MOVIE_COLUMNS, ["stage"])


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    wide = movie_profiles(spark, root, columns=())
    return profiling.numeric_rows(wide, profiling.NUMERIC_COLUMNS, ["stage"])


def numeric_moments(spark: SparkSession, root: str) -> DataFrame:
    wide = movie_profiles(spark, root, columns=(), stats=("a", "s"))
    return profiling.moments_rows(wide, profiling.NUMERIC_COLUMNS, ["stage"])


# ---------------------------------------------------------------- reports

def genre_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.group_summary(_genre_rows(spark, root), ["genre"], min_rows=5)


def genre_top15(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_n(genre_summary(spark, root),
                           [F.desc("avg_rating"), F.desc("movie_count"), F.asc("genre")], 15)


def popular_top10(spark: SparkSession, root: str) -> DataFrame:
    cols = ["movie_id", "title", "year", "rating_score", "rating_count", "collect_count", "genres"]
    return summaries.top_n(cleaned_movies(spark, root).select(*cols),
                           [F.desc("rating_count"), F.asc("movie_id")], 10)


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.trend(cleaned_movies(spark, root), "year", 1900, 2030, min_rows=3)


def genre_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.trend(_genre_rows(spark, root), "year", 1900, 2030, min_rows=3,
                           extra_keys=["genre"])


def director_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per director with at least three film rows: count and the rounded
    mean score and rating count. Directors are split like the other tag
    fields ('/', pieces trimmed of U+0020); the placeholder is left out."""
    rows = tags.explode_tags(cleaned_movies(spark, root), "directors", "director")
    return summaries.group_summary(rows, ["director"], min_rows=3)


def rating_histogram(spark: SparkSession, root: str, width: float = 0.5) -> DataFrame:
    """Per genre, the genre rows in each score band [b, b + width); bands
    without rows are absent. Bands are computed on the exact decimal score."""
    exact = F.col("rating_score").cast("decimal(20,10)")
    step = F.lit(Decimal(str(width)))
    band = (F.floor(exact / step) * step).cast("double")
    return (_genre_rows(spark, root).groupBy("genre", band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.group_summary(_country_rows(spark, root), ["country"], min_rows=5)


_RANK_COLUMNS = ["movie_id", "title", "year", "rating_score", "rating_count"]


def country_rank(spark: SparkSession, root: str) -> DataFrame:
    rows = _country_rows(spark, root).select("country", *_RANK_COLUMNS)
    ranked = ranking.rank_within(rows, ["country"], _best_first(), "rank_in_country")
    return ranked.select("country", "rank_in_country", *_RANK_COLUMNS)


def country_top3(spark: SparkSession, root: str) -> DataFrame:
    rows = _country_rows(spark, root).select("country", *_RANK_COLUMNS)
    top = ranking.top_per_group(rows, ["country"], _best_first(), 3, "rank_in_country")
    return (top.select("country", "rank_in_country", *_RANK_COLUMNS)
               .orderBy("country", "rank_in_country"))


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    rows = _genre_rows(spark, root).select("genre", *_RANK_COLUMNS)
    top = ranking.top_per_group(rows, ["genre"], _best_first(), 3, "rank_in_genre")
    return top.select("genre", "rank_in_genre", *_RANK_COLUMNS)


def genre_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence of each genre with each country: pairings and distinct films."""
    cleaned = cleaned_movies(spark, root)
    both = (cleaned.where((F.col("genres") != "Unknown") & (F.col("countries") != "Unknown"))
                   .select("movie_id", "genres", "countries"))
    pieces = tags.explode_tags(both, "genres", "genre", carry=["movie_id", "countries"],
                               placeholder=None)
    pairs = tags.explode_tags(pieces, "countries", "country", carry=["movie_id", "genre"],
                              placeholder=None)
    return pairs.groupBy("genre", "country").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("movie_id").alias("films"))


def duplicate_movie_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on two or more raw rows, with row count and distinct versions.

    Ids are counted on the id column alone; whole rows are compared only for
    the few ids that repeat.
    """
    every = raw_movies(spark, root).where(F.col("movie_id").isNotNull())
    repeated = every.groupBy("movie_id").count().where("count > 1").select("movie_id")
    raw = every.join(repeated, "movie_id", "left_semi")
    versions = raw.groupBy(*MOVIE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("movie_id")
                    .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
                    .where(F.col("rows") >= 2))


def movie_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per id: the one with the highest rating count (the
    latest scrape); among equal counts the greatest row is kept, so the
    choice is deterministic. Partial aggregation keeps one candidate per id
    per task before the shuffle."""
    cleaned = cleaned_movies(spark, root)
    rest = [c for c in MOVIE_COLUMNS if c not in ("movie_id", "rating_count")]
    best = F.max(F.struct("rating_count", *rest)).alias("_best")
    return (cleaned.groupBy("movie_id").agg(best)
                   .select("movie_id", *[F.col(f"_best.{c}").alias(c) for c in MOVIE_COLUMNS
                                         if c != "movie_id"])
                   .select(*MOVIE_COLUMNS))


def approx_rating_quantiles(spark: SparkSession, root: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the score per genre, from mergeable
    quantile sketches (rank error about n / accuracy)."""
    q = F.percentile_approx("rating_score", [0.5, 0.9], accuracy)
    return (_genre_rows(spark, root).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_movies_per_country(spark: SparkSession, root: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Distinct films per country from HyperLogLog++ sketches."""
    return (_country_rows(spark, root).groupBy("country")
            .agg(F.approx_count_distinct("movie_id", rsd).cast("double").alias("distinct_movies")))


def weighted_top250(spark: SparkSession, root: str) -> DataFrame:
    """The 250 best films by their mean score, pulled toward the overall mean as
    if each had the average number of ratings more at that mean. Each film
    counts once, as its latest scrape; films with too few ratings don't."""
    latest = F.max(F.struct("rating_count", "rating_score", "year", "title")).alias("_latest")
    films = (cleaned_movies(spark, root).groupBy("movie_id").agg(latest)
             .select("movie_id", "_latest.*").where("rating_score != 0"))
    mean, usual = films.agg(F.avg("rating_score"), F.avg("rating_count")).first()
    v, m = F.col("rating_count"), F.lit(usual).cast("double")
    score = F.coalesce(F.try_divide(
        v * F.col("rating_score") + m * F.lit(mean).cast("double"), v + m), F.lit(mean).cast("double"))
    order = [F.desc("weighted_score"), F.desc("rating_count"), F.col("movie_id")]
    best = films.withColumn("weighted_score", score).orderBy(*order).limit(250)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id",
                       "title", "year", "rating_score", "rating_count", "weighted_score")


def _letter_pairs(films: DataFrame) -> DataFrame:
    """(movie_id, pair): the pairs of neighbouring letters in each row's summary."""
    pairs = F.regexp_extract_all("summary", F.lit(r"(?=(\p{L}\p{L}))"), F.lit(1))
    return films.select("movie_id", F.explode(F.array_distinct(pairs)).alias("pair"))


def _film_features(films: DataFrame) -> DataFrame:
    """(id, feature) for every film of ``films``: its genres, countries and
    directors, and the ``SUMMARY_PAIRS`` rarest pairs of neighbouring letters in
    its summary among those that 2 to ``similar.RARE`` films have. Pairs work for
    text with and without spaces. Versions of a film count as one film."""
    def tagged(column: str) -> DataFrame:
        pieces = films.select("movie_id", F.explode(F.split(column, "/")).alias("tag"))
        return (pieces.withColumn("tag", F.regexp_replace("tag", r"^[\s\u00A0]+|[\s\u00A0]+$", ""))
                .where(~F.col("tag").isin("", cleaning.PLACEHOLDER))
                .select(F.col("movie_id").alias("id"),
                        F.concat(F.lit(f"{column} "), "tag").alias("feature")))

    # What too many of some films have, too many of all have. Most pairs in the
    # texts are such, and are left out before any are moved.
    whole = 1 << 30
    some = films.where(F.pmod(F.xxhash64("movie_id"), F.lit(whole))
                       < whole * COUNTED_FILMS // max(films.count(), 1))
    common = (_letter_pairs(some.dropDuplicates(["movie_id"])).groupBy("pair").count()
              .where(F.col("count") > similar.RARE).select("pair"))
    # Dealt by pair once, for both the removal of repeats and the count.
    rare = (_letter_pairs(films).join(F.broadcast(common), "pair", "left_anti")
            .repartition("pair").distinct()
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("pair")))
            .where(F.col("n").between(2, similar.RARE)))
    told = ranking.top_per_group(rare, ["movie_id"], [F.asc("n"), F.asc("pair")], SUMMARY_PAIRS)
    return (tagged("genres").union(tagged("countries")).union(tagged("directors"))
            .union(told.select("movie_id", F.concat(F.lit("summary "), "pair"))))


def similar_films(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` films that resemble each film of the cleaned catalogue most in
    genres, countries, directors and plot summary, with their similarity."""
    features = _film_features(cleaned_movies(spark, root))
    return similar.most_similar(features, k).select(
        F.col("id").alias("movie_id"), "rank", F.col("other").alias("similar_id"), "similarity")
