"""The jobs of this package over the tables of a data folder, with production settings.

Each takes ``(spark, data_dir)``, works on its whole table and returns one DataFrame.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, languages, merkle, packing, pii, secret_scan, toxicity
from tidewater.llm.batches import sampled
from tidewater.llm.cosine_join import near_vectors
from tidewater.llm.decontamination import contaminated
from tidewater.llm.licences import licences
from tidewater.llm.ngram_join import near_duplicates
from tidewater.llm.ranked_search import best_texts
from tidewater.llm.shards import balanced_shards
from tidewater.llm.spans import count_plain, plain, written
from tidewater.operators.graphs import saved
from tidewater.tables import read_table


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near copies (cosine of 0.95 or more) and its group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its set of 5-word shingles and its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also re-parameterised ones, with the item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that state a licence, with the statements found and where they stand."""
    return licences(read_table(spark, data_dir, "documents")).where(F.size("licences") > 0)


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    return found.select("doc_id", *(count_plain("spans", kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(written(plain("spans")), 256).alias("base_sha256"), written("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plainly written identifiers
    (``kind:start:end``), and all spans, disguised ones included."""
    return _span_digest(pii.personal_data(read_table(spark, data_dir, "documents")), pii.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic rules' spans, and all spans."""
    found = secret_scan.secrets(read_table(spark, data_dir, "documents"))
    return _span_digest(found, [rule.kind for rule in secret_scan.RULES if rule.plain])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probabilities of good quality and of toxicity, and the verdict."""
    documents = read_table(spark, data_dir, "documents")
    return with_toxicity(documents, data_dir).select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def with_toxicity(documents: DataFrame, data_dir: str, max_labels: int = 8_000) -> DataFrame:
    """Score documents with a chain trained on the folder's labelled documents, about ``max_labels`` at most.

    The labels are sampled and written out before they meet the texts: so few rows go to the texts,
    and the texts stay where they are.
    """
    spark = documents.sparkSession
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic").dropna()
    labelled = texts.join(saved(sampled(labels, "doc_id", max_labels), "labels"), "doc_id")
    return toxicity.score(documents, toxicity.train(labelled, ["quality", "toxic"], max_rows=max_labels))


def packed_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens, packed into training rows of 2,048 ids."""
    return packing.pack(bpe.encode(read_table(spark, data_dir, "documents"), bpe.load_ranks()))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded bytes."""
    ranks = bpe.load_ranks()
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. One in four (by a checksum of the id) is held out of
    the training, so accuracy can be measured on it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = languages.train(documents.where(~held_out))
    return languages.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the Merkle manifest of the table, with a trial of its proof.

    In a third of the documents (by a checksum of the id) the text is folded to lower case before the
    root is recomputed: ``verified`` is then false unless the text had no capital letter.
    """
    documents = read_table(spark, data_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = merkle.record_digest(*rest, F.col("text"))
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, merkle.record_digest(*rest, lower)).alias("presented"))
    found = merkle.proofs(leaves, "lang", "doc_id").withColumn("folded_root", merkle.folded(F.coalesce("presented", "leaf"), F.col("steps")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest("steps").alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 and its slot there. Shards have equal row counts, and documents with
    the same text stand together where that allows it. ``size`` is the text's bytes and one."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.md5("text").alias("link"))
    return balanced_shards(documents, "doc_id", "link").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best, with their rank and score."""
    return best_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
