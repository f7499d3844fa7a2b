"""From raw documents to token ids: the stages in order, each written out and read by the next.

Stages decide by document id: rows with the same id stay or go together, but rows with the same id and text,
as a repeated delivery brings, become one where near-duplicates go. Rows without an id cannot be told apart, so they stay.
Null and empty texts are clean. Extra columns are kept until the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, pii
from tidewater.llm.decontamination import contaminated, enough
from tidewater.llm.ngram_join import near_duplicates
from tidewater.llm.queries import with_toxicity
from tidewater.operators.graphs import saved
from tidewater.session import fresh_dir
from tidewater.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents by id. The ids are written out first, so Spark knows how many they are when it
    chooses the join and need not move the texts for a short list."""
    return docs.join(saved(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier chain does not find toxic."""
    return without(docs, with_toxicity(docs, data_dir).where("p_toxic >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of those that near-duplicates connect, and one row of it."""
    kept = without(docs, near_duplicates(docs).where("doc_id <> component_id"))
    # Only rows whose id comes again are shuffled with their texts.
    again = saved(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item and no long passage of one."""
    return without(docs, enough(contaminated(docs, read_table(spark, data_dir, "benchmark"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids."""
    return bpe.encode(docs, bpe.load_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
