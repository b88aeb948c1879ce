"""Word jobs over text lines.

Tokens are the non-empty pieces of a line split on U+0020 only, compared exactly by code points
(case, punctuation, tabs and Unicode normal form all matter).  Repeated lines count each time.
Counting is a partially aggregated group-by, so a frequent word costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import explode_tokens, tokens
from kestrel.operators.joins import broadcast_semi_join
from kestrel.operators.ranking import top_k
from kestrel.session import work_path
from kestrel.sources.files import append_parquet
from kestrel.sources.tables import read_table

TABLE = "corpus_lines"

TOKENS_CTE = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines),
w AS (SELECT word FROM t WHERE word <> '')
"""


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return explode_tokens(read_table(spark, folder, TABLE))


def word_counts_of(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return word_counts_of(word_tokens(spark, folder))


WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, count(*) AS n FROM w GROUP BY word"


def word_count_append(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Counts every word and appends the counts to the Parquet folder ``output``.

    Returns the rows of this run, read back from the folder.
    """
    target = output or work_path(spark, "word-counts")
    return append_parquet(word_counts(spark, folder), target)


def count_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each frequency, how many distinct words occur exactly that often."""
    return (word_counts(spark, folder).groupBy(F.col("n").alias("freq"))
            .agg(F.count(F.lit(1)).alias("words")))


COUNT_OF_COUNTS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT n AS freq, count(*) AS words FROM c GROUP BY n
"""


def word_count_scaled(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Counts times ``factor``, regrouped per word.

    The second grouping uses the same key as the count, so Spark keeps the first shuffle's
    partitioning and plans no second exchange.
    """
    scaled = word_counts(spark, folder).withColumn("n", F.col("n") * factor)
    return scaled.groupBy("word").agg(F.collect_list("n").alias("vals"))


WORD_COUNT_SCALED_SQL = TOKENS_CTE + "SELECT word, [count(*) * 10] AS vals FROM w GROUP BY word"


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties to the smaller word, ranked 1..k."""
    ranked = top_k(word_counts(spark, folder), [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


TOP_WORDS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def top_word_tokens(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Every occurrence of the ``k`` most frequent words.

    The chosen words are a set of at most ``k`` rows by construction, so broadcasting them is safe
    at any scale; the token stream is filtered by a broadcast semi join without a shuffle.
    """
    words = word_tokens(spark, folder)
    chosen = top_k(word_counts_of(words), [F.col("n").desc(), F.col("word").asc()], k).select("word")
    return broadcast_semi_join(words, chosen, ["word"])


TOP_WORD_TOKENS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
top AS (SELECT word FROM c ORDER BY n DESC, word LIMIT 2)
SELECT word FROM w WHERE word IN (SELECT word FROM top)
"""


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (mergeable sketches per task)."""
    return word_tokens(spark, folder).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_est"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its 0-based position among the line's tokens (built-in functions)."""
    lines = read_table(spark, folder, TABLE)
    return lines.select(F.posexplode(tokens(F.col("line"))).alias("pos", "word")).select(
        "word", F.col("pos").cast("int"))


def token_rows_udtf(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows through the SQL-registered user table function ``tokens_of_batch``.

    The function takes the lines as a table argument and works on whole Arrow batches (split,
    filter and numbering in Arrow compute and numpy), so no Python code runs per line.  The
    row-at-a-time form ``tokens_of(line)`` is registered too, for lateral joins.
    """
    from kestrel.operators import udfs

    udfs.register_all(spark)
    return spark.sql(f"SELECT word, pos FROM {udfs.TOKENS_OF_BATCH}(TABLE({{lines}}))",
                     lines=read_table(spark, folder, TABLE).select("line"))


TOKEN_POSITIONS_SQL = """
WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS p FROM corpus_lines)
SELECT p[i] AS word, CAST(i - 1 AS INT) AS pos FROM t, range(1, len(p) + 1) r(i)
"""


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of neighbouring words with its count and its lift: how much more often than by chance it occurs.

    The counts of first and second words come from the counted pairs, so the lines are read once for each.
    """
    words = read_table(spark, folder, TABLE).select(tokens(F.col("line")).alias("t")).where(F.size("t") > 1)
    size = F.size("t") - 1
    found = words.select(F.inline(F.arrays_zip(F.slice("t", 1, size).alias("word"), F.slice("t", 2, size).alias("next_word"))))
    pairs = found.toDF("word", "next_word").groupBy("word", "next_word").agg(F.count("*").alias("n"))
    firsts = pairs.groupBy("word").agg(F.sum("n").alias("first"))
    seconds = pairs.groupBy("next_word").agg(F.sum("n").alias("second"))
    total = pairs.agg(F.sum("n").cast("double")).scalar()
    return pairs.join(firsts, "word").join(seconds, "next_word").select(
        "word", "next_word", "n", (F.col("n") * total / (F.col("first").cast("double") * F.col("second"))).alias("lift"))


COLLOCATIONS_SQL = """
WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM corpus_lines),
p AS (SELECT unnest(t[:-2]) AS word, unnest(t[2:]) AS next_word FROM t WHERE len(t) > 1),
c AS (SELECT word, next_word, count(*) AS n FROM p GROUP BY ALL)
SELECT word, next_word, n, n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY next_word)) AS lift FROM c
"""
