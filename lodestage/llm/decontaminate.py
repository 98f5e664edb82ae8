"""Benchmark items that leaked into a corpus, by containment of word shingles.

An item has leaked into a document that contains 80% or more of its five-word
shingles.  A document may be thousands of times longer than an item, so their sets
are not alike as wholes; what is looked up is a MinHash sketch of each item: the
shingles with its smallest hashes.  Items are parted by size, and each size gets the
shortest sketch of which at least one shingle must lie in any document that contains
enough of the item.  So the search misses no leak, and documents that hold a sketched
shingle are then compared with all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestage.llm.tables import settle
from lodestage.llm.wordhash import SHINGLE_WORDS

CONTAINMENT = 0.8
_SPACE = " \t\n\r\x0b\x0c"


def _shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """The five-word shingles of each text, in any case, as rows of ``keys`` and a hash."""
    words = F.split(F.btrim(F.lower("text"), F.lit(_SPACE)), f"[{_SPACE}]+")
    places = F.when(F.size("_words") >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS))
    return (texts.select(*keys, words.alias("_words")).select(*keys, "_words", F.explode(places).alias("_place"))
            .select(*keys, F.xxhash64(*(F.get("_words", F.col("_place") + k) for k in range(SHINGLE_WORDS))).alias("shingle")))


def leaked_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Find the ``items`` (item_id, text) that ``docs`` (doc_id, text) contain.

    Returns one row per doc_id and item_id found, with ``containment``, the share of the
    item's distinct shingles that the document contains.  Null texts, items of fewer
    than five words and rows with a null id match nothing.  Rows that repeat an id count
    as one text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    # Written first, so that Spark knows the sizes when it chooses how to join.
    known = settle(_shingles(items.where("item_id is not null"), "item_id").distinct(), "items")
    sizes = known.groupBy("item_id").agg(F.count("*").alias("size"))
    by_hash = Window.partitionBy("item_id").orderBy("shingle")
    sketches = settle(known.withColumn("place", F.row_number().over(by_hash)).join(sizes, "item_id")
                      .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * containment) + 1)
                      .select("item_id", "shingle"), "sketches")
    candidates = settle(_shingles(docs, "doc_id").join(sketches, "shingle")
                        .select("doc_id", "item_id").distinct(), "candidates")
    shared = (_shingles(docs.join(candidates, "doc_id"), "doc_id", "item_id")
              .join(known, ["item_id", "shingle"], "left_semi").distinct()
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")))
    return (shared.join(sizes, "item_id")
            .select("doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= containment))
