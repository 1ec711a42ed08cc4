"""URL classification with allow and block rules, falling back to boosted trees when no rule matches.

The trees use a URL's lexical features and the block rate of labelled URLs for each suffix of its host.
Features, statistics and tree inference are all SQL expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log10,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsite.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from fleetsite.llm.fitting import sample_by_hash
from fleetsite.llm.frames import broadcast_if_small, stored, temp_column_name
from fleetsite.workspace import Staged

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as advertising, gambling, spam, pornography or piracy.
SPAM_TERMS = (
    "ads adserver adult bet bets betting casino cialis escort keygen pills poker porn slots spam viagra warez xxx"
).split()

_SUFFIX_LABELS = (1, 2, 3)
# Prior weight: with this many labelled URLs, a suffix's block rate is weighted equally with the global rate.
_SMOOTHING = 3.0
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_CHAR_RUN_PATTERN = r"(?s)(.)\1*+"


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def longest_matching_rule(
    url_host: Column, url_path: Column, rules: Mapping[str, str]
) -> Column:
    """Return a struct of ``rule`` and ``verdict`` for the longest matching rule, or null if none matches.

    ``rules`` maps ``host/path`` to a verdict. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. Ties are broken in favour of the longer host.
    """
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), url_host).endswith(
            f".{domain}"
        ) & url_path.startswith(slash + path_prefix)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(_CHAR_RUN_PATTERN), 0
    )
    weighted_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + F.length(run) * log2(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_sum / length


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's lengths, depths, character ratios, entropies and parameter counts, keyed by feature name."""
    full_url = coalesce(url, lit(""))
    url_host = host(url)
    url_path = path(url)
    query = _extract_url_part(url, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(F.length(text), lit(1))

    return {
        "length": F.length(full_url),
        "host_length": F.length(url_host),
        "path_length": F.length(url_path),
        "query_length": F.length(query),
        "host_depth": count_matches(url_host, r"[^.]+"),
        "path_depth": count_matches(url_path, "[^/]+"),
        "parameters": count_matches(query, "[^&;]+"),
        "host_hyphens": count_matches(url_host, "-"),
        "escapes": count_matches(full_url, "[%@]"),
        "digit_ratio": match_ratio(full_url, "[0-9]"),
        "host_digit_ratio": match_ratio(url_host, "[0-9]"),
        "host_vowel_ratio": match_ratio(url_host, "[aeiou]"),
        "entropy": entropy(full_url),
        "host_entropy": entropy(url_host),
        "secure": lower(full_url).startswith("https:").cast("int"),
    }


def label_by_lists(
    pages: DataFrame,
    rules: Mapping[str, str],
    spam_terms: Sequence[str] = SPAM_TERMS,
    url: str = "url",
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for a crawl without reviewed labels.

    A matching rule takes precedence. Otherwise, a URL is blocked if its host is missing or contains a spam term.
    """
    url_host = host(col(url))
    has_spam_term = arrays_overlap(
        split(url_host, "[^a-z]+"), lit(list(spam_terms)).cast("array<string>")
    )
    blocked_by_rule = (
        longest_matching_rule(url_host, path(col(url)), rules)["verdict"] == BLOCK
    )
    return pages.select(
        col(url).alias("url"),
        coalesce(blocked_by_rule, has_spam_term | (url_host == "")).alias("blocked"),
    )


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier: boosted trees, label counts per host suffix and fold, and the global block rate."""

    trees: BoostedTrees
    suffixes: Staged
    blocked_share: float


def train_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    sample_rows: int = 30_000,
    settings: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Count host suffixes over all labelled URLs, and fit the trees on at most ``sample_rows`` distinct rows.

    Suffixes are target-encoded out of fold, using two folds, so that a training row's own label does
    not leak into its features. Rows with a null label are dropped. With no training rows, every score is 0.5.
    """
    train_df = labelled_df.select(
        col(url).cast("string").alias("url"), col(label).cast("int").alias("label")
    )
    train_df = train_df.where(col("label").isNotNull())
    fold = pmod(F.hash("url"), lit(2))

    def count_per_fold(condition: Column) -> Column:
        return array(
            *[count_if(condition & (col("fold") == fold_id)) for fold_id in (0, 1)]
        )

    suffixes_df = train_df.select(
        "label",
        fold.alias("fold"),
        explode(array(*_host_suffix_hashes(col("url")))).alias("suffix"),
    )
    suffix_counts = stored(
        suffixes_df.groupBy("suffix").agg(
            count_per_fold(lit(True)).alias("seen"),
            count_per_fold(col("label") == 1).alias("bad"),
        ),
        share=try_divide(F.sum(_sum_folds(col("bad"))), F.sum(_sum_folds(col("seen")))),
    )
    prior_rate = suffix_counts.metrics["share"] or 0.0
    features_df = _with_features(
        sample_by_hash(train_df, sample_rows),
        "features",
        "url",
        suffix_counts,
        prior_rate,
        1 - fold,
    )
    sample_df = features_df.select("draw", "label", "features.*")
    train_matrix = np.array(sample_df.orderBy("draw").take(sample_rows), float).reshape(
        -1, len(sample_df.columns)
    )
    return UrlModel(
        fit_boosted_trees(train_matrix[:, 2:], train_matrix[:, 1], settings),
        suffix_counts,
        prior_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score`` and a ``verdict`` to ``pages``.

    A matching rule determines the verdict. Otherwise it is ``block`` only if the score is strictly above
    ``threshold``. A URL that is null or lacks ``://`` has an empty host and path and matches no rule.
    Long URLs are not truncated.
    """
    features_col = temp_column_name()
    features_df = _with_features(
        pages, features_col, url, model.suffixes, model.blocked_share
    )
    fields = [
        f"{features_col}.{field}"
        for field in features_df.schema[features_col].dataType.names
    ]
    scored_df = features_df.withColumns(
        {
            "host": host(col(url)),
            "path": path(col(url)),
            "block_score": model.trees.probability(fields),
        }
    )
    rule = longest_matching_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], model_verdict)}
    ).drop(features_col)


def _host_suffix_hashes(url: Column) -> list[Column]:
    return [
        xxhash64(lit(depth), substring_index(host(url), ".", -depth))
        for depth in _SUFFIX_LABELS
    ]


def _sum_folds(counts: Column) -> Column:
    return counts[0] + counts[1]


def _with_features(
    df: DataFrame,
    output_col: str,
    url: str,
    suffix_counts: Staged,
    prior_rate: float,
    fold: Column | None = None,
) -> DataFrame:
    """Add all features as the struct ``output_col``, using suffix counts from ``fold``, or both folds if None."""
    features = lexical_features(col(url))
    temp_cols = []
    for depth, suffix_hash in zip(_SUFFIX_LABELS, _host_suffix_hashes(col(url))):
        join_key, *count_cols = [
            temp_column_name() for _ in suffix_counts.frame.columns
        ]
        df = df.join(
            broadcast_if_small(suffix_counts).toDF(join_key, *count_cols),
            suffix_hash == col(join_key),
            "left",
        )
        url_count, blocked_count = (
            zeroifnull(_sum_folds(col(c)) if fold is None else col(c)[fold])
            for c in count_cols
        )
        features[f"blocked_rate_{depth}"] = (
            blocked_count + _SMOOTHING * prior_rate
        ) / (url_count + _SMOOTHING)
        features[f"popularity_{depth}"] = floor(
            log10(1 + url_count * (1 if fold is None else 2))
        )
        temp_cols += [join_key, *count_cols]
    feature_cols = [
        value.cast("double").alias(feature) for feature, value in features.items()
    ]
    return df.withColumn(output_col, struct(*feature_cols)).drop(*temp_cols)
