"""Credential detection using regex rules and a context-aware character-level network."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit, right, transform, xxhash64

from kithstars.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    with_computed_columns,
)
from kithstars.llm.char_network import CharNetwork, Example
from kithstars.llm.descent import fit_logistic, sigmoid
from kithstars.llm.documents import to_valid_utf8
from kithstars.llm.redaction import redact_spans
from kithstars.llm.secret_candidates import (
    CONTEXT_CHARACTERS,
    MODEL_KIND,
    find_candidates,
)
from kithstars.llm.secret_examples import generate_synthetic_findings

FINDING_SCHEMA = "before STRING, candidate STRING, after STRING, is_secret BOOLEAN"
SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value_start: INT, score: DOUBLE>>"

# Hold out one in every N findings from training for calibration and threshold selection.
HOLDOUT_DIVISOR = 4


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its logit calibration (slope, intercept) and decision threshold."""

    network: CharNetwork
    calibration: np.ndarray
    threshold: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(examples)))


def bootstrap_findings(
    docs: DataFrame, n_synthetic: int = 12_000, n_corpus: int = 2_000
) -> DataFrame:
    """Build labelled training data for a corpus with no reviewed findings.

    Combines ``n_synthetic`` generated findings with a sample of at most ``n_corpus`` unambiguous
    corpus candidates: rule matches are secrets, while bare numbers and parts of e-mail addresses
    are not. The sample gives the network in-domain examples of both classes.
    """
    corpus_findings_df = map_batches(
        docs.select(to_valid_utf8().alias("text")),
        _label_unambiguous_candidates,
        FINDING_SCHEMA,
    )
    synthetic_table = pa.table(
        list(zip(*generate_synthetic_findings(n_synthetic))), corpus_findings_df.columns
    )
    return docs.sparkSession.createDataFrame(synthetic_table).union(
        _sample_findings(corpus_findings_df, n_corpus)
    )


def fit_secret_model(
    findings_df: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train and calibrate the network, then choose a threshold that meets ``min_recall``.

    The threshold is 0.5, or lower if needed to meet the recall target on the holdout set.
    Unlabelled rows are ignored, duplicates are dropped, and null strings are treated as empty.

    Args:
        findings_df: rows with ``before``, ``candidate``, ``after`` and ``is_secret``.
        min_recall: fraction of holdout secrets that must score at or above the threshold.
        max_findings: maximum size of the training sample, which is selected by row hash.
        seed: random seed for weight initialisation and batch sampling.

    Raises:
        ValueError: if there are fewer than two secrets or fewer than two non-secrets.
    """
    labelled_df = findings_df.filter("is_secret IS NOT NULL").select(
        right(to_valid_utf8("before"), lit(CONTEXT_CHARACTERS)).alias("before"),
        to_valid_utf8("candidate").alias("candidate"),
        left(to_valid_utf8("after"), lit(CONTEXT_CHARACTERS)).alias("after"),
        "is_secret",
    )
    rows = sorted(
        _sample_findings(labelled_df, max_findings).collect(),
        key=lambda row: row.is_secret,
    )
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 2:
        raise ValueError(
            "training needs at least two secrets and two harmless findings"
        )
    is_holdout = (
        np.where(labels, labels.cumsum(), (~labels).cumsum()) % HOLDOUT_DIVISOR == 1
    )

    network = CharNetwork(seed)
    network.fit(
        [rows[index][:3] for index in np.flatnonzero(~is_holdout)], labels[~is_holdout]
    )
    logits = network.logits([rows[index][:3] for index in np.flatnonzero(is_holdout)])
    calibration = _calibrate(logits, labels[is_holdout])
    secret_scores = np.sort(
        sigmoid(np.polyval(calibration, logits[labels[is_holdout]]))
    )[::-1]
    recall_threshold = secret_scores[
        max(0, math.ceil(min_recall * len(secret_scores)) - 1)
    ]
    return SecretModel(network, calibration, min(0.5, float(recall_threshold)))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each full ``text``, adding ``secrets`` and a ``redacted_text`` with their values masked.

    Spans use code-point offsets and are ordered by start, then kind: ``assign``, ``access``,
    ``hex``, ``model``. The network scores every span. Rule matches (the first three kinds) are
    always reported; other candidates must meet the model's threshold. Null and empty texts have no
    secrets. No shuffle is required, and an empty input produces an empty result.
    """
    scanned_df = with_computed_columns(
        docs, to_valid_utf8(), partial(_scan_texts, model=model), SECRETS_SCHEMA
    )
    value_spans = transform(
        "secrets", lambda span: span.withField("start", span["value_start"])
    )
    return scanned_df.withColumn(
        "redacted_text", redact_spans(to_valid_utf8(), value_spans, "[SECRET]")
    )


def _sample_findings(findings_df: DataFrame, sample_size: int) -> DataFrame:
    return (
        findings_df.distinct()
        .orderBy(xxhash64(*findings_df.columns))
        .limit(sample_size)
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, smoothing the targets to keep the fit finite for separable classes."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    return fit_logistic(np.vander(logits, 2), targets, np.ones(len(labels)), ridge=1e-3)


def _label_unambiguous_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        rows = [
            (*example, candidate.kind != MODEL_KIND)
            for _, candidate, example in find_candidates(batch["text"])
            if candidate.kind != MODEL_KIND or _is_obvious_non_secret(*example)
        ]
        if rows:
            yield list(zip(*rows))


def _is_obvious_non_secret(before: str, candidate: str, after: str) -> bool:
    is_assigned = ":" in before or "=" in before
    return not is_assigned and (candidate.isdigit() or "@" in (before[-1:], after[:1]))


def _scan_texts(texts: pa.Array, model: SecretModel) -> Columns:
    candidates = list(find_candidates(texts))
    scores = model.probabilities([example for _, _, example in candidates])
    secrets = [[] for _ in range(len(texts))]
    for (row_index, candidate, _), score in zip(candidates, scores):
        if candidate.kind != MODEL_KIND or score >= model.threshold:
            secrets[row_index].append((*candidate, score))
    return [secrets]
