"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage reads the full output of the previous one and is materialized as Parquet in the shared
directory, so losing an executor never recomputes an earlier stage. All stages but the last preserve
their input columns, including extra ones. Empty input produces empty output, and texts are never
truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from fleetsite.llm import bpe, decontamination, language, minhash, pii
from fleetsite.llm.queries import tokenizer_file
from fleetsite.sources.tables import read_table
from fleetsite.workspace import spool


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The model is trained on the documents' own ``lang`` labels. Rows with a null ``lang`` are classified
    like any other; if all labels are null, every text with a letter is kept. Duplicate rows are kept.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows
    collapse to one. Rows with no words or no ``doc_id`` are not clustered and are always kept.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept and nulls are preserved."""
    redacted_df = pii.redact_pii(docs, pii.train_pii_model(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count, and the SHA-256 of the decoded text.

    A null or empty text has no tokens.
    """
    return bpe.round_trip(docs, tokenizer_file()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
