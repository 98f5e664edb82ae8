"""Text analytics jobs over ``corpus_lines`` (path, line_no, line).

Each job reads the whole table from ``tables_dir`` and returns a lazy
DataFrame; Spark prunes the scan to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.functions.render import count_line
from lodestage.functions.text import split_on_spaces
from lodestage.operators import line_stats, sketches, words
from lodestage.session import read_input


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) over every line: the core word count."""
    return words.count_words(corpus_lines(spark, tables_dir).select("line"))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, pos, token): raw tokens, empty ones kept."""
    return words.tokenize_words(corpus_lines(spark, tables_dir))


def drop_empty_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, pos, word): the words of every line."""
    return words.drop_empty_tokens(corpus_lines(spark, tables_dir))


def blank_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_lines, blank_lines) over all lines."""
    return line_stats.blank_line_count(corpus_lines(spark, tables_dir))


def line_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_lines, len_sum, len_min, len_max, len_mean) in UTF-16 units."""
    return line_stats.line_length_stats(corpus_lines(spark, tables_dir))


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'word: count' lines of the word count."""
    counts = word_count(spark, tables_dir)
    return counts.select(count_line("word", "count").alias("line"))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, word, count): word counts within each file."""
    return words.count_words_per_file(corpus_lines(spark, tables_dir))


def line_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, n_lines, blank_lines, len_sum, len_min, len_max) per file."""
    return line_stats.line_stats_per_file(corpus_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, word, count) for the k most frequent words."""
    return words.top_words(word_count(spark, tables_dir), k)


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_files, count): in how many files each word occurs, and how often."""
    return words.word_file_frequency(corpus_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, rank, word, count, score): the ten words that most set each file apart."""
    return words.file_keywords(corpus_lines(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """(word, next_word, count, score): the names and set phrases of the text files."""
    return words.collocations(corpus_lines(spark, tables_dir), min_count)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(distinct_words, n_words): estimated distinct words (within 2%), exact occurrences."""
    occ = words.word_occurrences(corpus_lines(spark, tables_dir).select("line"))
    est = sketches.approx_distinct(occ, "word")
    return est.select(F.col("distinct").alias("distinct_words"), F.col("n").alias("n_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, eps: float = 0.0005) -> DataFrame:
    """(word, est_count) for the words holding at least about eps of all occurrences."""
    occ = words.word_occurrences(corpus_lines(spark, tables_dir).select("line"))
    return sketches.frequent_items(occ, "word", eps)


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(p, len_at_p) for p in 0.5, 0.9, 0.99, 0.999, rank error well under 0.001 n."""
    return line_stats.line_length_quantiles(corpus_lines(spark, tables_dir))


def user_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, idx, piece): each line split on single spaces by a
    caller-supplied one-to-many function."""
    from lodestage.operators.mappers import flat_map_column

    return flat_map_column(corpus_lines(spark, tables_dir), split_on_spaces,
                           "line", keys=("path", "line_no"), pos="idx", out="piece")


# DuckDB statements over the input tables (registered as views under their
# names) that state what the exact text jobs return; the tests compare the
# jobs with them.
WORDS_SQL = r"""
SELECT path, line_no, unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM corpus_lines
"""

WORD_COUNT_SQL = rf"""
SELECT word, count(*)::BIGINT AS "count" FROM ({WORDS_SQL}) GROUP BY word
"""

TOKENIZE_WORDS_SQL = r"""
SELECT path, line_no, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token
FROM (SELECT path, line_no, regexp_split_to_array(line, '[^\p{L}]+') AS t FROM corpus_lines)
"""

DROP_EMPTY_TOKENS_SQL = r"""
SELECT path, line_no, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS word
FROM (SELECT path, line_no, regexp_extract_all(line, '\p{L}+') AS w FROM corpus_lines)
"""

LINE_PROFILE_SQL = r"""
SELECT line, path,
       length(regexp_replace(line, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS n,
       regexp_full_match(line, '[\x00-\x20]*') AS blank
FROM corpus_lines
"""

BLANK_LINE_COUNT_SQL = rf"""
SELECT count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines
FROM ({LINE_PROFILE_SQL})
"""

LINE_LENGTH_STATS_SQL = rf"""
SELECT count(*)::BIGINT AS n_lines, sum(n)::BIGINT AS len_sum, min(n) AS len_min,
       max(n) AS len_max, sum(n)::DOUBLE / count(*) AS len_mean
FROM ({LINE_PROFILE_SQL})
"""

FORMAT_COUNTS_SQL = rf"""
SELECT word || ': ' || "count" AS line FROM ({WORD_COUNT_SQL})
"""

WORD_COUNT_PER_FILE_SQL = rf"""
SELECT path, word, count(*)::BIGINT AS "count" FROM ({WORDS_SQL}) GROUP BY path, word
"""

LINE_STATS_PER_FILE_SQL = rf"""
SELECT path, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       sum(n)::BIGINT AS len_sum, min(n) AS len_min, max(n) AS len_max
FROM ({LINE_PROFILE_SQL}) GROUP BY path
"""

TOP_WORDS_SQL = rf"""
SELECT (row_number() OVER (ORDER BY "count" DESC, word))::INT AS rank, word, "count"
FROM ({WORD_COUNT_SQL}) ORDER BY rank LIMIT 100
"""

WORD_FILE_FREQUENCY_SQL = rf"""
SELECT word, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS "count"
FROM ({WORDS_SQL}) GROUP BY word
"""

FILE_KEYWORDS_SQL = rf"""
WITH per_file AS ({WORD_COUNT_PER_FILE_SQL}),
holders AS (SELECT word, count(*) AS n_files FROM per_file GROUP BY word),
files AS (SELECT count(DISTINCT path) AS n FROM corpus_lines),
scored AS (SELECT path, word, "count", round("count" * ln(n / n_files), 6) AS score
           FROM per_file JOIN holders USING (word), files)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY score DESC, word))::INTEGER AS rank,
       word, "count", score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

USER_FLAT_MAP_SQL = r"""
SELECT path, line_no, (generate_subscripts(p, 1) - 1)::INT AS idx, unnest(p) AS piece
FROM (SELECT path, line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS p
      FROM corpus_lines)
"""

TEXT_SINK_SQL = r"""
SELECT line FROM corpus_lines WHERE NOT regexp_matches(line, '[\r\n]')
"""

LEGACY_WORD_COUNTS_SQL = rf"""
SELECT word, "count"::DECIMAL(38,0) AS "count" FROM ({WORD_COUNT_SQL}) WHERE length(word) <= 64
"""

WORD_COLLOCATIONS_SQL = r"""
WITH found AS (SELECT regexp_extract_all(line, '\p{L}+') AS w FROM corpus_lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM found WHERE len(w) > 1),
counts AS (SELECT p[1] AS word, p[2] AS next_word, count(*)::BIGINT AS n FROM pairs GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER (PARTITION BY word) AS a, sum(n) OVER (PARTITION BY next_word) AS b,
                sum(n) OVER () AS total FROM counts)
SELECT word, next_word, n AS "count", ln(n::DOUBLE * total / (a::DOUBLE * b)) AS score
FROM sums WHERE n >= 5 AND n * total > a * b
"""
