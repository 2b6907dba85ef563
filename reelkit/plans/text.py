"""Queries over a text corpus held as lines (table ``text_lines``:
path, line_no, value), plus the word-count job over a folder of text files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import mentions, words
from reelkit.plans.movies import cleaned_movies
from reelkit.session import scratch_dir
from reelkit.sources.tables import read_table
from reelkit.sources.text import read_lines


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    return words.tokenize(text_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return words.word_count(text_lines(spark, root))


def top_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return words.top_words_per_group(text_lines(spark, root), "path", 3)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return words.approx_distinct_words(text_lines(spark, root))


def frequent_words_approx(spark: SparkSession, root: str) -> DataFrame:
    return words.frequent_words(text_lines(spark, root), share=0.001)


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of the corpus lines."""
    return words.top_words(text_lines(spark, root), 10)


def text_index_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the search index of the corpus to ``out``, replacing the previous
    one, and return it. It is stored in the order of words, so looking up a
    word reads only the row groups whose range holds it."""
    path = out or scratch_dir(spark, "text_index")
    (words.index(text_lines(spark, root), scratch_dir(spark, "word_files"))
     .sortWithinPartitions("word", "path")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def film_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles of at least four characters that occur in the corpus: how
    many films have the title, and how many lines and files mention it."""
    titles = (cleaned_movies(spark, root).select("movie_id", F.trim("title").alias("title"))
              .where(F.length("title") >= 4))
    films = titles.groupBy("title").agg(F.count_distinct("movie_id").alias("films"))
    found = mentions.mentions(text_lines(spark, root), titles, "title")
    return found.join(films, "title").select("title", "films", "lines", "files")


def top_words_in_folder(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The word-count job over a folder of text files, read line by line."""
    return words.top_words(read_lines(spark, folder), n)


def main(argv: list[str] | None = None) -> None:
    """``python -m reelkit.plans.text <folder> [n]``: print the top words."""
    from reelkit.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    n = int(args[1]) if len(args) > 1 else 10
    for row in top_words_in_folder(spark, args[0], n).collect():
        print(f"{row.word}\t{row.n}")


if __name__ == "__main__":
    main()
