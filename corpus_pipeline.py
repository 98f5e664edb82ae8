"""The corpus pipeline: from raw documents to a mix that is ready to train on.

Each stage takes the documents that the stage before it kept and the folder with the
other tables, and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.llm.decontaminate import leaked_items
from lodestage.llm.jobs import GOOD_SCORE, table
from lodestage.llm.mixing import damped_weights, mix_sources
from lodestage.llm.neardup import near_duplicates
from lodestage.llm.quality import train_quality_model
from lodestage.llm.repeats import without_repeats
from lodestage.llm.tables import settle


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose doc_id is in ``dropped``; rows with a null doc_id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score low for quality, learning from all labels."""
    model = train_quality_model(docs, table(spark, tables_dir, "labels"))
    return docs.where(model.score_column(F.col("text")) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, once."""
    kept = _without(docs, near_duplicates(docs).where("doc_id <> group_id"))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text that repeats earlier text.  Documents of which nothing is left stay, empty."""
    cut, document = without_repeats(docs), F.col("document")
    text = F.when(document["text"].isNotNull(), F.col("kept_text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[new.get(name, document[name]).alias(name) for name in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, leaked_items(docs, table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order documents so that sources keep their target shares, small ones above their
    size.  Files written from the result hold the mix in order of slot and place.  These and
    on_target take the place of columns of the same name."""
    added = ["slot", "place", "on_target"]
    kept = [F.col("document")[name].alias(name) for name in docs.columns if name.lower() not in added]
    mixed = mix_sources(docs, damped_weights(docs)).select(*kept, *added)
    return mixed.repartitionByRange("slot").sortWithinPartitions("slot", "place")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated text", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
