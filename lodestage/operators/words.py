"""Word tokenizing and counting over lines of text.

Every operator takes a DataFrame with a text column (``line`` by default) and
returns a DataFrame; nothing is collected.  Counting relies on Spark's partial
(map-side) aggregation, so a handful of very frequent words, or one file that
holds a large share of all lines, never lands in one reducer unaggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestage.functions.text import raw_tokens, words


def tokenize_words(lines: DataFrame, line: str = "line",
                   keys: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One row per raw token (empty ones kept): keys, ``pos`` (0-based), ``token``."""
    return lines.select(*keys, F.posexplode(raw_tokens(line)).alias("pos", "token"))


def drop_empty_tokens(lines: DataFrame, line: str = "line",
                      keys: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One row per word occurrence: keys, ``pos`` among the line's words, ``word``."""
    return lines.select(*keys, F.posexplode(words(line)).alias("pos", "word"))


def word_occurrences(lines: DataFrame, line: str = "line",
                     keys: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence (optionally with some key columns).

    Split, explode and drop the empty tokens: all three stay inside Spark's
    generated code, which is faster than filtering the token array with a
    lambda first.
    """
    tokens = lines.select(*keys, F.explode(raw_tokens(line)).alias("word"))
    return tokens.where(F.col("word") != F.lit(""))


def count_per_element(df: DataFrame, *cols: str) -> DataFrame:
    """Exact 64-bit count of each distinct combination of ``cols`` (NULL is a group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, count) for every distinct word of every line."""
    return count_per_element(word_occurrences(lines, line), "word")


def count_words_per_file(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """(path, word, count): word counts within each file."""
    return count_per_element(word_occurrences(lines, line, keys=[path]), path, "word")


def word_file_frequency(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """(word, n_files, count): files holding each word and its total count.

    Counts are first reduced per (file, word), so the second aggregation only
    sees one row per file a word occurs in.
    """
    per_file = count_words_per_file(lines, line, path)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("count").cast("bigint").alias("count"))


def file_keywords(lines: DataFrame, k: int = 10, line: str = "line", path: str = "path") -> DataFrame:
    """(path, rank, word, count, score): the ``k`` words that most set each file apart.

    The score is a word's count in the file times the log of how many files there are
    for each that holds the word, rounded to 6 decimals.  Words that score 0, as those in
    every file do, are left out; ties go to the word first in code point order.  Spark
    keeps only ``k`` words per file and task before it shuffles them by file.
    """
    per_file = count_words_per_file(lines, line, path)
    holders = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    all_files = lines.select(path).distinct().agg(F.count(F.lit(1))).scalar()
    score = F.round(F.col("count") * F.ln(all_files / F.col("n_files")), 6)
    best_first = Window.partitionBy(path).orderBy(F.desc("score"), F.asc("word"))
    return (per_file.join(holders, "word").withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select(path, "rank", "word", "count", "score"))


def collocations(lines: DataFrame, min_count: int = 5, line: str = "line") -> DataFrame:
    """(word, next_word, count, score): neighbouring words of a line that occur together at
    least ``min_count`` times and more often than chance.

    The score is the log of how many times more often (pointwise mutual information).  Only
    distinct pairs are shuffled again after they are counted.
    """
    found = lines.select(words(line).alias("found")).where(F.size("found") > 1)
    pairs = found.select(F.explode(F.arrays_zip(
        F.slice("found", 1, F.size("found") - 1).alias("word"), F.slice("found", 2, F.size("found") - 1).alias("next_word")))
        .alias("pair")).select("pair.word", "pair.next_word")
    counts = count_per_element(pairs, "word", "next_word")
    begins = counts.groupBy("word").agg(F.sum("count").alias("begins"))
    ends = counts.groupBy("next_word").agg(F.sum("count").alias("ends"))
    total = counts.agg(F.sum("count")).scalar()
    ratio = F.col("count").cast("double") * total / (F.col("begins").cast("double") * F.col("ends"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    return (counts.where(F.col("count") >= min_count).join(begins, "word").join(ends, "next_word")
            .where(whole("count") * total.cast("decimal(19,0)") > whole("begins") * whole("ends"))
            .select("word", "next_word", "count", F.ln(ratio).alias("score")))


def count_differences(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """(word, stored_count, text_count): the words whose counts differ.

    ``stored`` and ``counted`` hold (word, count).  Stored rows of one word are summed,
    those without a word too; ``counted`` has one row per word.  The count of a side that
    lacks the word is NULL.
    """
    totals = stored.groupBy("word").agg(
        F.sum(F.col("count").cast("decimal(28,0)")).cast("decimal(38,0)").alias("stored_count"))
    both = totals.join(counted.withColumnRenamed("count", "text_count"), "word", "full")
    return both.where(~F.col("stored_count").eqNullSafe(F.col("text_count"))).select(
        "word", "stored_count", "text_count")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: (rank, word, count).

    Ranked by count descending, ties by word in code point order (Spark
    compares strings by UTF-8 bytes, which orders code points the same way).
    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, never a full sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")
