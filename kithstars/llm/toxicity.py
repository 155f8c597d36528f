"""Toxicity scoring trained on document labels, with sentence-level attribution."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, xxhash64

from kithstars.llm.arrays import to_list_array, lengths_to_offsets, find_run_starts
from kithstars.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    with_computed_columns,
)
from kithstars.llm.documents import to_valid_utf8
from kithstars.llm.noisy_or import Bags, NoisyOr
from kithstars.llm.sentences import STEM_LENGTHS, Sentences

# A cue must be at least MIN_CUE_RATIO times as frequent in toxic documents as in clean ones, and
# its G statistic must be significant at the 0.1% level.
MIN_CUE_RATIO = 3
MIN_CUE_EVIDENCE = 10.83

# A cue's prior weight is PRIOR_SCALE * (G statistic - MIN_CUE_EVIDENCE) / toxic document count.
PRIOR_SCALE = 16

SCORES_SCHEMA = (
    "score DOUBLE, offending ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)
BAGS_SCHEMA = "content BIGINT, toxic BOOLEAN, n_sentences BIGINT, n_words BIGINT, hits ARRAY<ARRAY<SMALLINT>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A cue vocabulary (lowercase words, and stems ending in ``-``) and its noisy-OR model."""

    cues: list[str]
    noisy_or: NoisyOr


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_cues: int = 4_000,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from document-level labels.

    Null labels and labels with no matching document are ignored. A document with multiple labels
    is toxic if any of them is. Without toxic examples, no cues are selected and all scores are low.

    Args:
        docs: rows with ``doc_id`` and ``text``.
        labels: rows with ``doc_id`` and ``toxic`` (0 or 1).
        max_documents: maximum size of the training sample, which is drawn by hashing ``doc_id``.
        max_cues: maximum number of word and stem features, at most 32,767.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    examples = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    priors = _drop_redundant_stems(_select_top_cues(examples, max_cues))
    cues = list(priors)

    texts = examples.select(xxhash64("text").alias("content"), "toxic", "text")
    bags = map_batches(texts, partial(_extract_bag_features, cues=cues), BAGS_SCHEMA)
    table = (
        bags.distinct()
        .toArrow()
        .sort_by([("content", "ascending"), ("toxic", "ascending")])
    )
    hits = table["hits"].combine_chunks()
    training_bags = Bags(
        table["n_sentences"].to_numpy(),
        table["n_words"].to_numpy(),
        pc.list_parent_indices(hits).to_numpy(),
        pc.list_parent_indices(hits.flatten()).to_numpy(),
        hits.flatten().flatten().to_numpy(),
    )
    noisy_or = NoisyOr.fit(
        training_bags, table["toxic"].to_numpy(), np.array([*priors.values()])
    )
    return ToxicityModel(cues, noisy_or)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full ``text``, and its ``offending`` sentences.

    For documents scoring at least ``min_score``, ``offending`` lists the code-point span and score
    of each sentence that reaches either ``min_score`` or a tenth of the document's highest sentence
    score. Text that is null or has no words scores 0. Requires no shuffle, and empty input returns
    an empty result.
    """
    score_batch = partial(_score_texts, model=model, min_score=min_score)
    return with_computed_columns(docs, to_valid_utf8(), score_batch, SCORES_SCHEMA)


def _select_top_cues(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Return the features most associated with toxicity by G-test, with their prior weights."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    if not n_toxic or not n_clean:
        return {}
    partial_counts = map_batches(
        examples, _count_features, "cue STRING, toxic BIGINT, clean BIGINT"
    )
    counts = partial_counts.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )

    def log_likelihood(hits: Column, n: int) -> Column:
        return sum(coalesce(k * log(k / n), lit(0.0)) for k in (hits, n - hits))

    toxic, clean = col("toxic"), col("clean")
    unpooled_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    is_predictive = (toxic * n_clean >= MIN_CUE_RATIO * clean * n_toxic) & (
        g_statistic >= MIN_CUE_EVIDENCE
    )
    top_cues = (
        counts.filter(is_predictive).orderBy(g_statistic.desc(), "cue").limit(max_cues)
    )
    prior = PRIOR_SCALE * (g_statistic - MIN_CUE_EVIDENCE) / n_toxic
    return dict(top_cues.select("cue", prior).collect())


def _drop_redundant_stems(priors: dict[str, float]) -> dict[str, float]:
    """Drop stems whose prior is no higher than that of a word or longer stem they are a prefix of.

    Such a stem would also flag its other words, which the labels give no evidence against.
    """
    redundant_stems = {
        stem
        for cue, prior in priors.items()
        for stem in (
            f"{cue[:n]}-" for n in STEM_LENGTHS if n < len(cue.removesuffix("-"))
        )
        if stem in priors and priors[stem] <= prior
    }
    return {cue: prior for cue, prior in priors.items() if cue not in redundant_stems}


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield per-batch counts of the toxic and clean documents that contain each feature."""
    for batch in split_batches(batches, "text"):
        sentences = Sentences(batch["text"])
        document_of_word = sentences.document_of_sentence[sentences.sentence_of_word]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for features in sentences.features():
            encoded = features.dictionary_encode(null_encoding="encode")
            vocabulary = encoded.dictionary
            pairs = np.sort(
                document_of_word << 32
                | encoded.indices.to_numpy()[sentences.word_numbers]
            )
            doc_indices, feature_indices = np.divmod(
                pairs[find_run_starts(pairs)], 1 << 32
            )
            counts = np.bincount(
                2 * feature_indices + is_toxic[doc_indices],
                minlength=2 * len(vocabulary),
            )
            valid_indices = np.flatnonzero(vocabulary.is_valid())
            yield vocabulary.take(valid_indices), counts[2 * valid_indices + 1], counts[
                2 * valid_indices
            ]


def _build_bags(
    sentences: Sentences, n_texts: int, cues: list[str]
) -> tuple[Bags, np.ndarray]:
    """Return the bags for a batch and the indices of the sentences that contain a cue."""
    vocabulary = pa.array(cues, pa.large_string())
    cues_of_word = np.stack(
        [pc.index_in(f, vocabulary).fill_null(-1) for f in sentences.features()], 1
    )
    matched_words = np.flatnonzero(
        (cues_of_word >= 0).any(axis=1)[sentences.word_numbers]
    )
    cue_indices = cues_of_word[sentences.word_numbers[matched_words]]
    hit_sentences = sentences.sentence_of_word[
        matched_words[np.nonzero(cue_indices >= 0)[0]]
    ]
    sentence_indices, sentence_of_hit = np.unique(hit_sentences, return_inverse=True)
    doc_indices = sentences.document_of_sentence
    n_sentences = np.bincount(doc_indices, minlength=n_texts)
    n_words = np.bincount(doc_indices[sentences.sentence_of_word], minlength=n_texts)
    return (
        Bags(
            n_sentences,
            n_words,
            doc_indices[sentence_indices],
            sentence_of_hit,
            cue_indices[cue_indices >= 0],
        ),
        sentence_indices,
    )


def _extract_bag_features(
    batches: Iterator[pa.RecordBatch], cues: list[str]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        bags, _ = _build_bags(Sentences(batch["text"]), len(batch), cues)
        hits_by_sentence = to_list_array(
            bags.cue_of_hit, lengths_to_offsets(np.bincount(bags.sentence_of_hit))
        )
        hits = _group_by_document(
            hits_by_sentence, bags.document_of_sentence, len(batch)
        )
        yield batch["content"], batch["toxic"], bags.n_sentences, bags.n_words, hits


def _score_texts(texts: pa.Array, model: ToxicityModel, min_score: float) -> Columns:
    sentences = Sentences(texts)
    bags, sentence_indices = _build_bags(sentences, len(texts), model.cues)
    doc_scores, sentence_scores = model.noisy_or.probabilities(bags)
    doc_indices = bags.document_of_sentence
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    is_offending = (doc_scores[doc_indices] >= min_score) & (
        sentence_scores >= np.minimum(min_score, max_scores[doc_indices] / 10)
    )
    columns = [
        *sentences.spans(sentence_indices[is_offending]),
        sentence_scores[is_offending],
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "score"])
    return doc_scores, _group_by_document(spans, doc_indices[is_offending], len(texts))


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, n_documents: int
) -> pa.ListArray:
    return to_list_array(
        values, lengths_to_offsets(np.bincount(doc_indices, minlength=n_documents))
    )
