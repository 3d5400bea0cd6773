"""URL filtering with explicit allow/block rules, falling back to a classifier on host and path.

The classifier is a logistic regression on hashed character n-grams, so it needs no vocabulary and
can match words embedded in longer names.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from staymart.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from staymart.llm.frames import (
    map_texts,
    broadcast_object,
    sanitize_text,
    with_struct_fields,
)
from staymart.llm.logistic import SparseMatrix, fit_logistic

ALLOW, BLOCK = "allow", "block"

NUM_FEATURES = 2**18
NGRAM_LENGTHS = range(3, 6)
URL_PARTS = ("host", "path")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on a URL's hashed n-grams, with "block" as the positive class."""

    intercept: float
    weights: np.ndarray


def url_parts() -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path from ``url``. Both are empty without ``://``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``; the path ends at ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def hashed_ngrams(texts: pa.Array, part: str) -> SparseMatrix:
    """Build hashed n-gram features per host or path, with boundary markers and digits mapped to 0.

    Rows are scaled to roughly unit L2 norm so that a long path does not outweigh the host.
    """
    padded = pc.binary_join_element_wise(
        "^", pc.utf8_lower(texts.cast(pa.string())), "$", ""
    )
    padded = pc.replace_substring_regex(padded, "[0-9]", "0")
    code_points = np.frombuffer(
        from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    row_idx = offsets_to_row_indices(
        lengths_to_offsets(np.asarray(pc.utf8_length(padded)))
    )
    hashes = np.full(len(code_points), URL_PARTS.index(part) << 32, np.uint64)
    rows, columns = [], []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        last_chars = code_points[length - 1 :]
        hashes = mix64(hashes[: len(last_chars)] + last_chars)
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                row_idx[: len(last_chars)] == row_idx[length - 1 :]
            )
            rows.append(row_idx[valid_starts])
            columns.append(
                (hashes[valid_starts] % np.uint64(NUM_FEATURES)).astype(np.int64)
            )
    rows = np.concatenate(rows)
    columns = np.concatenate(columns)
    return SparseMatrix(
        rows, columns, np.bincount(rows)[rows] ** -0.5, (len(texts), NUM_FEATURES)
    )


def train_url_model(
    labelled_urls: DataFrame, sample_rows: int = 20_000, ridge: float = 1e-4
) -> UrlModel:
    """Fit the model on at most ``sample_rows`` rows of ``url`` and ``blocked``, sampled by hash.

    Null labels and duplicates are dropped. A model trained with no labels blocks nothing.
    """
    parts = [column.alias(name) for name, column in url_parts().items()]
    examples = (
        labelled_urls.select(*parts, col("blocked").cast("double")).dropna().distinct()
    )
    sample = examples.orderBy(xxhash64(*examples.columns)).limit(sample_rows).toArrow()
    weights = np.zeros(NUM_FEATURES)
    if not len(sample):
        return UrlModel(0.0, weights)
    host, path = (
        hashed_ngrams(sample[part].combine_chunks(), part) for part in URL_PARTS
    )
    feature_ids, columns = np.unique(
        np.append(host.columns, path.columns), return_inverse=True
    )
    entries = (
        np.append(host.rows, path.rows),
        columns,
        np.append(host.values, path.values),
    )
    features = SparseMatrix(*entries, (len(sample), len(feature_ids)))
    labels = np.asarray(sample["blocked"])
    weights[feature_ids], intercept = fit_logistic(
        features, labels, np.ones(len(labels)), ridge=ridge
    )
    return UrlModel(intercept, weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` and ``score``.

    The longest matching rule applies, with ties going to the first. If none matches, URLs scoring
    above the threshold are blocked. Null or malformed URLs are scored with an empty host and path.
    Duplicates and other columns pass through; existing output columns are overwritten.
    """
    weights = broadcast_object(pages, model.weights)
    parts = url_parts()
    pages = with_struct_fields(
        pages, struct(*(column.alias(name) for name, column in parts.items()))
    )

    def partial_logit(part: str) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(hashed_ngrams(texts, part) @ weights.value, pa.float64())

        return map_texts(score_batch, "double", col(part))

    score = 1 / (
        1 + exp(-(model.intercept + partial_logit("host") + partial_logit("path")))
    )
    matched = _best_matching_rule(rules)
    verdict = coalesce(
        matched["verdict"], when(score > threshold, BLOCK).otherwise(ALLOW)
    )
    result = struct(
        matched["rule"].alias("rule"), verdict.alias("verdict"), score.alias("score")
    )
    return with_struct_fields(pages, result)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
