"""Detect personal data (PII) with weak supervision, using only Spark SQL expressions.

Regexes generate candidate spans, and labeling functions vote on each one. Votes are aggregated over
the corpus by vote pattern, of which there are at most a few thousand. These counts are used to
estimate labeler reliabilities, compute a probabilistic label for each pattern, and train a logistic
regression classifier that scores each span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from kithstars.llm import label_model
from kithstars.llm.descent import fit_logistic
from kithstars.llm.documents import (
    KEY_COLUMNS,
    document_key,
    let,
    to_valid_utf8,
    with_findings,
)
from kithstars.llm.personal_labelers import (
    PII_KINDS,
    build_labeler_votes,
    passes_rule,
    build_surface_features,
)
from kithstars.llm.redaction import redact_spans
from kithstars.llm.tables import CompressedScratchTable
from kithstars.sources.scratch import tidy

CONTEXT_CHARACTERS = 32

# Prior probability that a candidate span is PII.
BASE_RATE = 0.3


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities, a bias per PII kind, and a weight per vote and surface feature."""

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a row from ``find_candidate_spans`` is PII."""
        terms = zip_with(
            "evidence", lit(self.weights), lambda feature, weight: feature * weight
        )
        logit = aggregate(
            terms, lit(self.biases)[col("rank")], lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-logit))


@tidy
def find_personal_data(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Scan each full ``text`` for PII, adding ``personal_data`` spans and ``redacted_text``.

    Offsets are in code points, and spans are ordered by kind as in ``PII_KINDS``, then by start.
    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    always reported, with ``by_rule`` set. Other spans are reported if the classifier, trained on
    ``docs`` itself, scores them at least ``min_probability``. Spans of different kinds may overlap.
    A null or empty text has no spans, and empty input produces empty output.
    """
    spans = CompressedScratchTable(find_candidate_spans(docs)).rows
    scored = spans.withColumn("probability", fit_span_classifier(spans).probability())
    accepted = scored.filter(col("by_rule") | (col("probability") >= min_probability))
    collected_spans = collect_list(
        struct("rank", "kind", "start", "end", "by_rule", "probability")
    )
    sorted_spans = transform(
        sort_array(collected_spans), lambda span: span.dropFields("rank")
    )
    findings = accepted.groupBy(*KEY_COLUMNS).agg(sorted_spans.alias("spans"))

    def build_output_columns(doc_findings: Column) -> dict[str, Column]:
        return {
            "personal_data": coalesce(doc_findings["spans"], array()),
            "redacted_text": redact_spans(
                to_valid_utf8(), doc_findings["spans"], "[PERSONAL]"
            ),
        }

    return with_findings(docs, findings, build_output_columns)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each kind's leftmost non-overlapping matches, with votes and features as ``evidence``.

    A match's offset is the total length of the preceding gaps and matches. A window function
    computes this sum, because doing so within a row would be quadratic in the number of matches.
    """
    text = col("text")
    matches = concat(
        *[_extract_matches(text, rank, name) for rank, name in enumerate(PII_KINDS)]
    )
    exploded = docs.select(*document_key(), to_valid_utf8().alias("text")).select(
        *KEY_COLUMNS, inline(matches)
    )
    offset_window = Window.partitionBy(*KEY_COLUMNS, "rank").orderBy("number")
    with_offsets = (
        exploded.repartition(*KEY_COLUMNS)
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(offset_window).cast("int")
        )
    )
    return with_offsets.select(
        *KEY_COLUMNS,
        "rank",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        coalesce(passes_rule(), lit(False)).alias("by_rule"),
        array(
            *build_labeler_votes().values(), *build_surface_features().values()
        ).alias("evidence"),
    )


def fit_span_classifier(spans: DataFrame) -> SpanClassifier:
    """Estimate labeler reliabilities on all spans and train on the resulting soft labels."""
    labeler_names = list(build_labeler_votes())
    patterns = sorted(spans.groupBy("rank", "evidence").count().collect())
    one_hot_kinds = np.eye(len(PII_KINDS))[[row["rank"] for row in patterns]]
    features = np.array([row["evidence"] for row in patterns], float)
    features = features.reshape(-1, len(labeler_names) + len(build_surface_features()))
    counts = np.array([row["count"] for row in patterns], float)

    votes = features[:, : len(labeler_names)]
    reliabilities = label_model.fit_reliabilities(votes, counts, BASE_RATE)
    labels = label_model.compute_posteriors(votes, reliabilities, BASE_RATE)
    coefficients = fit_logistic(
        np.hstack([one_hot_kinds, features]), labels, counts, ridge=0.01
    ).tolist()
    return SpanClassifier(
        dict(zip(labeler_names, reliabilities.tolist())),
        coefficients[: len(PII_KINDS)],
        coefficients[len(PII_KINDS) :],
    )


def _extract_matches(text: Column, rank: int, kind_name: str) -> Column:
    """Extract matches of one PII kind, each with its context and the preceding gap's length."""
    kind = PII_KINDS[kind_name]

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(rank).alias("rank"),
                lit(kind_name).alias("kind"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                F.substring(gaps[index], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                value.alias("value"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(
            split(text, kind.pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(array_size(values) > 0, matches).otherwise(array())

    values = regexp_extract_all(text, lit(kind.pattern), 0)
    return let(when(_contains_any(text, kind.signs), values), build_matches_or_empty)


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(substring) for substring in substrings])
