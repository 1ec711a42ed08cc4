"""Queries that run each corpus operator on its table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from fleetsite.llm import (
    bpe,
    decontamination,
    grid_order,
    language,
    licenses,
    minhash,
    pii,
    quality,
    toxicity,
    urls,
)
from fleetsite.llm.fitting import join_sampled_labels
from fleetsite.llm.license_rules import BASE_RULES
from fleetsite.llm.pii_labelers import STRICT_KINDS
from fleetsite.sources.tables import read_table

MAX_LABEL_ROWS = 30_000
QUALITY_CUTOFF = 0.3
URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the end-of-word BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def _is_held_out(folds: int, fold_index: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = get("matches", 0)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on positive labels only, holding out 20% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    positive_ids = (
        read_table(spark, data_dir, "labels")
        .where(~held_out & (col("quality") == 1))
        .select("doc_id")
    )
    model = quality.train_quality_model(
        join_sampled_labels(docs, positive_ids, MAX_LABEL_ROWS), docs.where(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    categories = ["toxic", *toxicity.CATEGORY_SEEDS]
    model = toxicity.train_toxicity_model(
        toxicity.derive_category_labels(
            join_sampled_labels(docs, labels, MAX_LABEL_ROWS)
        ),
        categories,
    )
    score_cols = [f"{category}_score" for category in categories]
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", col("flagged").alias("toxic"), *score_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = language.train_language_model(docs.where(~held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster, at a cosine similarity threshold of 0.95."""
    return grid_order.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three base licence rules, and all detected licences."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = col("base")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"] < len(BASE_RULES))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on rules and spam terms."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.label_by_lists(pages, URL_RULES))
    return urls.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a Jaccard threshold of 0.8 on four-word shingles."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"),
        minhash.MinHashSettings(shingle_words=4),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strict-kind PII spans, along with all detected spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_pii(docs, pii.train_pii_model(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ],
        sha2(format_spans(filter_spans(*STRICT_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
