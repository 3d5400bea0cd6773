"""A quality classifier based on a small ensemble of interpretable rules over text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from staymart.llm.frames import let, sanitize_text, with_struct_fields
from staymart.llm.rule_ensemble import RuleEnsemble, fit_rules
from staymart.llm.text_statistics import measure_text, compute_ratios
from staymart.operators.sizes import ensure_parallelism
from staymart.scratch import materialize


def build_features(counts: Column) -> dict[str, Column]:
    """Build the model's feature columns, which depend only on the text."""
    lexical_diversity = counts["n_distinct_words"] / sqrt(
        greatest(counts["n_words"], lit(1))
    )
    return {
        **compute_ratios(counts),
        "n_words": counts["n_words"].cast("double"),
        "variety": lexical_diversity,
    }


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit rules on at most ``sample_rows`` labelled documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1, null ids and ids without a document are ignored. Conflicting labels
    are resolved by majority vote, with ties going to 1. Duplicate documents count once. If there
    are no labelled documents, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    majority_labels = valid_labels.groupBy("doc_id").agg(
        F.round(avg(label_col)).alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )

    texts = ensure_parallelism(docs.select("doc_id", sanitize_text().alias("text")))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    features = materialize(
        with_struct_fields(labelled, _text_features(col("text"))).drop("text")
    )
    # Texts that share an id could exceed the sample size, so the limit is applied again.
    ordered = features.distinct().orderBy(xxhash64(*features.columns))
    sample = ordered.limit(sample_rows).drop("doc_id").toArrow()
    columns = {name: np.asarray(sample[name]) for name in sample.column_names}
    targets = columns.pop("label")
    return fit_rules(columns, targets)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold, else 0).

    The model runs as a column expression on whole texts, and a null text scores like an empty one.
    Duplicates, null ids and other columns pass through; existing output columns are replaced.
    """

    def build_prediction(score: Column) -> Column:
        return struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        )

    score = let(_text_features(sanitize_text()), model.probability)
    return with_struct_fields(ensure_parallelism(docs), let(score, build_prediction))


def _text_features(text: Column) -> Column:
    def to_feature_struct(counts: Column) -> Column:
        return struct(
            *(value.alias(name) for name, value in build_features(counts).items())
        )

    return let(measure_text(text), to_feature_struct)
