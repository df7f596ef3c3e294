"""Toxicity detection with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence, and the document score is the noisy-or ``1 - prod(1 - p)``
of the sentence scores (Viola, Platt and Zhang, 2005). Training needs only document labels, but the
sentence scores locate the toxic spans, and one toxic sentence can flag a text of any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64

from payatlas.llm.arrays import (
    list_array,
    mix64,
    counts_to_run_ids,
    concat_ranges,
    sorted_distinct,
    struct_array,
)
from payatlas.llm.batches import apply_to_texts, pieces, utf8
from payatlas.llm.columns import unique_column_name
from payatlas.llm.words import TokenisedTexts, split_words
from payatlas.workspace import checkpoint_as_table

# Features are whole words and their prefixes of these lengths, which inflected forms share.
STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
# Maximum sentence length and co-occurrence window, both in words.
LONGEST_SENTENCE, NEARBY = 64, 100
# Log-odds of a sentence with no matched feature, low enough that length alone never flags a text.
NON_TOXIC_LOG_ODDS = -25.0

_SENTENCE_END_TABLE = bytes(byte in b".!?\n" for byte in range(256))
_PREFILTER_SHIFT = np.uint64(64 - 16)
_RESULT_TYPE = (
    "struct<score:double, offending:array<struct<start:long, end:long, score:double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: log-odds are ``bias`` plus the matched features' ``weights``.

    ``features`` holds sorted hashes. ``weights`` has one extra, final entry for co-occurrence,
    added for each matched word that has a different matched word nearby.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 2**24,
) -> ToxicityModel:
    """Fit the model to the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Trains on a deterministic sample of at most ``max_examples`` whole texts, up to half from each
    class and at most ``max_bytes`` in total; sample weights restore the true class proportions.
    Null ids and labels are ignored, texts are deduplicated, and conflicting labels resolve to
    toxic. Unless both classes have examples, the model flags nothing as toxic.
    """
    doc_labels = checkpoint_as_table(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    clean_labels, toxic_labels = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (False, True)
    )
    examples = checkpoint_as_table(
        docs.select("doc_id", utf8("text").alias("text"))
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .groupBy(xxhash64("text").alias("draw"))
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    hash_literals, remaining_bytes = [], max_bytes
    for text_hash, size in (
        examples.select("draw", length("text")).sort("draw").take(max_examples)
    ):
        if size <= remaining_bytes:
            hash_literals.append(f"{text_hash}L")
            remaining_bytes -= size
    sample = (
        examples.where(f"draw IN ({', '.join(hash_literals) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )

    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    class_weights = {
        c: size / max((is_toxic == c).sum(), 1) for c, size in class_sizes.items()
    }
    sample_weights = np.where(
        is_toxic, 1.0, class_weights.get(False, 1) / class_weights.get(True, 1)
    )
    return fit_noisy_or(sample["text"].combine_chunks(), is_toxic, sample_weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's ``score`` from 0 to 1 and its ``offending`` sentences, without a shuffle.

    ``offending`` lists the sentences that score at least 0.5, as half-open character ranges of
    ``text`` with their scores. Sentences end at ``.!?``, at line breaks and after
    ``LONGEST_SENTENCE`` words. A null text, or one without words, scores 0. All rows are kept,
    including duplicates, and existing ``score`` and ``offending`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    result_column = unique_column_name(docs, "result")
    result_expr = apply_to_texts(
        lambda texts: _score_texts(texts, ToxicityModel(**broadcast_model.value)),
        _RESULT_TYPE,
        "text",
    )
    fields = {name: col(result_column)[name] for name in ("score", "offending")}
    return (
        docs.withColumn(result_column, result_expr)
        .withColumns(fields)
        .drop(result_column)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose toxicity score is below ``threshold``."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") < threshold).select("row.*")


def fit_noisy_or(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    llr_threshold: float = 7.0,
    l1_penalty: float = 0.5,
    leak: float = 0.005,
    n_steps: int = 400,
) -> ToxicityModel:
    """Fit the noisy-or model by maximising the L1-regularised weighted likelihood with Adam.

    Weights are non-negative, so harmless words around an insult cannot mask it. Only features
    returned by ``_select_toxic_features`` get a weight. A small ``leak`` term accounts for toxic
    labels that no sentence explains.
    """
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), NON_TOXIC_LOG_ODDS)
    features, llr = _select_toxic_features(texts, is_toxic, llr_threshold)
    feature_idx, sentence_idx, doc_idx = _occurrences(texts, features)
    matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    doc_idx = doc_idx[matched_sentences]

    # The last two parameters are the co-occurrence weight and the bias. Features with a higher
    # log-likelihood ratio are penalised less.
    penalties = np.append(l1_penalty * (llr_threshold / llr) ** 2, [0, 0])
    lower_bounds = np.append(np.zeros(len(features)), [0, NON_TOXIC_LOG_ODDS])
    # Initialise the weights high, because a sentence that scores near zero has almost no gradient.
    parameters = np.append(np.full(len(features), 5.0), [0, -8.0])
    momentum = second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        logits = parameters[-1] + np.bincount(
            sentence_idx, parameters[feature_idx], len(doc_idx)
        )
        hazards = np.logaddexp(0, logits)
        doc_probs = -np.expm1(-leak - np.bincount(doc_idx, hazards, len(texts)))
        doc_grads = sample_weights * (1 - is_toxic / doc_probs)
        logit_grads = doc_grads[doc_idx] * -np.expm1(-hazards)
        weight_grads = np.bincount(
            feature_idx, logit_grads[sentence_idx], len(features) + 1
        )
        gradient = np.append(weight_grads, logit_grads.sum()) + penalties
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        parameters = np.maximum(
            parameters - 0.5 * (1 - step / n_steps) * update, lower_bounds
        )
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def _extract_features(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return all feature hashes, whole words first, and the index of each one's source word."""
    lengths = words.ends - words.starts
    prefixes = words.heads()
    hashes = [mix64(words.hashes())]
    word_idx = [np.arange(len(lengths))]
    for stem_length in STEM_BYTE_LENGTHS:
        word_idx.append(np.flatnonzero(lengths >= stem_length))
        hashes.append(mix64(prefixes[word_idx[-1]] << np.uint64(64 - 8 * stem_length)))
    return np.concatenate(hashes), np.concatenate(word_idx)


def _find_sentence_starts(words: TokenisedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    terminators = np.flatnonzero(
        np.frombuffer(words.original.translate(_SENTENCE_END_TABLE), bool)
    )
    boundaries = np.union1d(words.starts.searchsorted(terminators), words.firsts)
    n_chunks = -(-np.diff(boundaries) // LONGEST_SENTENCE)
    return np.append(
        boundaries[:-1].repeat(n_chunks)
        + LONGEST_SENTENCE * concat_ranges(0, n_chunks),
        boundaries[-1],
    )


def _match_features(
    features: np.ndarray, words: TokenisedTexts, sentence_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and sentence index of each match against the sorted ``features``.

    Index ``len(features)`` is the co-occurrence feature: a matched word with a different matched
    word nearby. It separates sustained abuse from an isolated, harmless use of an ambiguous word.
    """
    hashes, word_idx = _extract_features(words)
    prefilter = np.zeros(2**16, bool)
    prefilter[features >> _PREFILTER_SHIFT] = True
    candidates = np.flatnonzero(prefilter[(hashes >> _PREFILTER_SHIFT).view(np.int64)])
    feature_idx = np.minimum(
        features.searchsorted(hashes[candidates]), len(features) - 1
    )
    is_match = features[feature_idx] == hashes[candidates]
    feature_idx = feature_idx[is_match]
    match_word_idx = word_idx[candidates[is_match]]

    matched_words = sorted_distinct(match_word_idx)
    doc_idx = words.firsts.searchsorted(matched_words, "right")
    cooccurs = (
        (np.diff(matched_words) <= NEARBY)
        & (np.diff(doc_idx) == 0)
        & (np.diff(hashes[matched_words]) != 0)
    )
    cooccurring_words = np.union1d(
        matched_words[:-1][cooccurs], matched_words[1:][cooccurs]
    )
    feature_idx = np.append(feature_idx, np.full(len(cooccurring_words), len(features)))
    return (
        feature_idx,
        sentence_starts.searchsorted(
            np.append(match_word_idx, cooccurring_words), "right"
        )
        - 1,
    )


def _score_texts(texts: Sequence[bytes], model: ToxicityModel) -> pa.StructArray:
    words = split_words(texts)
    sentence_starts = _find_sentence_starts(words)
    doc_idx = counts_to_run_ids(np.diff(sentence_starts.searchsorted(words.firsts)))
    feature_idx, sentence_idx = _match_features(model.features, words, sentence_starts)
    logits = model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(doc_idx)
    )
    logits[np.bincount(sentence_idx, minlength=len(doc_idx)) == 0] = NON_TOXIC_LOG_ODDS
    hazards = np.logaddexp(0, logits)
    toxic_idx = np.flatnonzero(logits >= 0)
    offending = struct_array(
        start=words.characters_before(
            words.starts[sentence_starts[toxic_idx]], doc_idx[toxic_idx]
        ),
        end=words.characters_before(
            words.ends[sentence_starts[toxic_idx + 1] - 1], doc_idx[toxic_idx]
        ),
        score=-np.expm1(-hazards[toxic_idx]),
    )
    return struct_array(
        score=np.abs(np.expm1(-np.bincount(doc_idx, hazards, len(texts)))),
        offending=list_array(
            offending, np.bincount(doc_idx[toxic_idx], minlength=len(texts))
        ),
    )


def _occurrences(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each match's feature and sentence index, and each sentence's document index."""
    batch_results, n_sentences = [], 0
    for batch_slice in pieces(texts):
        words = split_words(texts[batch_slice].to_pylist())
        sentence_starts = _find_sentence_starts(words)
        feature_idx, sentence_idx = _match_features(features, words, sentence_starts)
        doc_idx = batch_slice.start + counts_to_run_ids(
            np.diff(sentence_starts.searchsorted(words.firsts))
        )
        batch_results.append((feature_idx, n_sentences + sentence_idx, doc_idx))
        n_sentences += len(doc_idx)
    return tuple(map(np.concatenate, zip(*batch_results)))


def _select_toxic_features(
    texts: pa.Array, is_toxic: np.ndarray, llr_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features over-represented in toxic texts and their log-likelihood ratios (LLR).

    Only features with an LLR above ``llr_threshold`` are selected.
    """
    features, toxic_counts, doc_freqs = _count_features(texts.filter(is_toxic))
    clean_features, all_clean_counts, _ = _count_features(texts.filter(~is_toxic))
    _, toxic_idx, clean_idx = np.intersect1d(
        features, clean_features, assume_unique=True, return_indices=True
    )
    clean_counts = np.bincount(toxic_idx, all_clean_counts[clean_idx], len(features))
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + all_clean_counts.sum() + 2
    )
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate + 1e-12) / (1 - base_rate)
    )
    # Require an odds ratio above 4 to exclude words that merely belong to a language or topic
    # with a somewhat higher share of toxic texts.
    is_selected = (
        (llr > llr_threshold)
        & (doc_freqs > 1)
        & (toxic_rate * (1 - base_rate) > 4 * base_rate * (1 - toxic_rate))
    )
    return features[is_selected], llr[is_selected]


def _count_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted features, their occurrence counts and their document frequencies.

    Words are deduplicated within each text before counting.
    """
    features = np.empty(0, np.uint64)
    counts = np.empty(0)
    doc_freqs = np.empty(0)
    for batch_slice in pieces(texts, 2**20):
        words = split_words(texts[batch_slice].to_pylist())
        (hashes, word_idx), doc_salts = _extract_features(words), mix64(
            counts_to_run_ids(words.counts)
        )
        dedup_mask = _first_occurrence_mask(words.hashes() + doc_salts)[word_idx]
        hashes, is_first_in_doc = hashes[dedup_mask], _first_occurrence_mask(
            hashes[dedup_mask] + doc_salts[word_idx[dedup_mask]]
        )
        features, feature_idx = np.unique(
            np.append(features, hashes), return_inverse=True
        )
        counts = np.bincount(feature_idx, np.append(counts, np.ones(len(hashes))))
        doc_freqs = np.bincount(feature_idx, np.append(doc_freqs, is_first_in_doc))
    return features, counts, doc_freqs


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    return (
        np.bincount(np.unique(values, return_index=True)[1], minlength=len(values)) > 0
    )
