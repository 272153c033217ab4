"""Language identification for documents that may be multilingual.

Each language is modeled as a distribution over hashed byte n-grams. A text is split into short
spans, each assumed to be monolingual, and expectation-maximization (EM) estimates the language
proportions. Languages are selected greedily: starting from the best single language, the top
candidate is added as long as it improves the log-likelihood by more than a penalty. Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014), use the
same selection method.

Texts are lowercased, and non-letter ASCII characters are treated as word separators.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    to_struct_list_array,
)
from shoptrail.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_text_features,
    map_slices,
    sanitized_text,
)
from shoptrail.llm.tables import read_corpus_table, in_fold
from shoptrail.llm.words import ALPHABETIC_TABLE, split_words

UNDETERMINED = "und"
GRAM_SIZES = (1, 2, 3, 4)
SPAN_BYTES = 32
SMOOTHING = 0.01

# The model is sent to every task, so cap its size: with many languages, each gets fewer buckets.
MAX_BUCKETS = 2**18
MAX_WEIGHTS = 2**24

# Adding a language must improve the log-likelihood by this much plus log(number of spans) / 2.
PENALTY = 20.0
TOLERANCE = 1e-4

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram hash bucket and language. Bucket 0 means "no n-gram"."""

    languages: list[str]
    weights: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the rows with a non-null `lang` and a letter in their `text`."""
    labeled_docs = docs.select("lang", sanitized_text()).filter(col("lang").isNotNull())
    n_languages = labeled_docs.select("lang").distinct().count()
    buckets = min(MAX_BUCKETS, MAX_WEIGHTS // max(n_languages, 1))
    count_fn = partial(_count_ngrams, buckets=buckets)
    schema = "lang string, bucket long, n long"
    partial_counts = map_slices(labeled_docs, count_fn, schema, 4 * SLICE_BYTES)
    counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(counts["lang"].unique().to_pylist())
    lang_idx = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    freqs = np.zeros((buckets, len(languages)))
    freqs[counts["bucket"].to_numpy(), lang_idx] = counts["n"].to_numpy()
    freqs /= freqs.sum(axis=0)
    # Smoothing gives unseen n-grams the same weight in every language, regardless of training set
    # size. N-grams of all sizes cover the same bytes, so together they count as one observation.
    weights = np.log((1 - SMOOTHING) * freqs + SMOOTHING / buckets) / len(GRAM_SIZES)
    return LanguageModel(languages, weights.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Predict each row's languages, returning `doc_id`, `lang_pred`, `score` and `mixture`.

    `lang_pred` is the dominant language and `score` is its share. `mixture` lists the detected
    languages by descending share, with ties broken by name. A text that is null or has no letters
    is labeled `und` with score 0, as is every text if the model has no languages. Predictions
    depend only on each row's text, so null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    predict_fn = partial(_predict_languages, model=model, penalty=penalty)
    return map_text_features(
        docs.select("doc_id", sanitized_text()), predict_fn, _PREDICTION_SCHEMA
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages, holding out a quarter of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def estimate_mixtures(
    log_likelihoods: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate the language proportions of each text.

    `log_likelihoods` has one row per span, and text i has `sizes[i]` > 0 spans.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    one_hot = np.eye(log_likelihoods.shape[1])
    relative_ll = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -500.0
    )
    likelihoods = np.exp(relative_ll)
    monolingual_ll = np.add.reduceat(relative_ll, starts)
    shares = one_hot[monolingual_ll.argmax(axis=1)]
    best_ll = monolingual_ll.max(axis=1)
    min_gain = penalty + np.log(sizes) / 2

    # A mixture's relative log-likelihood cannot exceed 0, so most texts can skip EM.
    active = np.flatnonzero(best_ll + min_gain < 0)
    while len(active):
        span_likelihoods = likelihoods[concat_ranges(starts[active], sizes[active])]
        n_spans = sizes[active]
        marginal = (span_likelihoods * np.repeat(shares[active], n_spans, axis=0)).sum(
            axis=1, keepdims=True
        )
        potential_gain = np.add.reduceat(
            np.log(np.maximum(span_likelihoods / marginal, 1)),
            sizes_to_offsets(n_spans)[:-1],
        )
        candidate_lang = np.where(shares[active] > 0, -1, potential_gain).argmax(axis=1)
        new_shares, new_ll = _run_em(
            span_likelihoods, n_spans, (shares[active] + one_hot[candidate_lang]) / 2
        )
        improved = new_ll > best_ll[active] + min_gain[active] + TOLERANCE
        active = active[improved]
        shares[active], best_ll[active] = new_shares[improved], new_ll[improved]
    return shares


def _run_em(
    span_likelihoods: np.ndarray, sizes: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run EM to convergence and return each text's language shares and log-likelihood."""
    starts = sizes_to_offsets(sizes)[:-1]
    log_likelihood = np.zeros(len(sizes))
    active = np.arange(len(sizes))
    while len(active):
        n_spans = sizes[active]
        active_starts = sizes_to_offsets(sizes[active])[:-1]
        joint = span_likelihoods[concat_ranges(starts[active], n_spans)] * np.repeat(
            shares[active], n_spans, axis=0
        )
        marginal = joint.sum(axis=1)
        new_shares = (
            np.add.reduceat(joint / marginal[:, None], active_starts) / n_spans[:, None]
        )
        delta = np.abs(new_shares - shares[active]).max(axis=1)
        shares[active], log_likelihood[active] = new_shares, np.add.reduceat(
            np.log(marginal), active_starts
        )
        active = active[delta > TOLERANCE]
    return shares, log_likelihood


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words of `texts` as a single byte array, with each text's offset."""
    words = split_words(pc.utf8_lower(texts), ALPHABETIC_TABLE)
    return words.data, words.starts[words.offsets]


def _hash_ngrams(
    data: np.ndarray, ends: np.ndarray, buckets: int
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the bucket at every byte, or 0 if it crosses a text boundary."""
    windows = sliding_uint64(data)[:-1].copy()
    for size in GRAM_SIZES:
        hashes = (windows & LOW_BYTE_MASKS[size]) * GOLDEN_RATIO_64 >> 32
        bucket_ids = (hashes * np.uint64(buckets - 1) >> 32).view(np.int64) + 1
        truncated_idx = (ends[:, None] - np.arange(1, size)).ravel()
        bucket_ids[
            truncated_idx[(truncated_idx >= 0) & (truncated_idx < len(bucket_ids))]
        ] = 0
        yield bucket_ids


def _count_ngrams(batch: pa.RecordBatch, buckets: int) -> Columns:
    batch = batch.filter(_has_letter(batch["text"]))
    result = {"lang": [], "bucket": [], "n": []}
    for lang in batch["lang"].unique():
        data, ends = _normalize_to_bytes(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        )
        hashed_ngrams = _hash_ngrams(data, ends, buckets)
        counts = sum(
            np.bincount(bucket_ids, minlength=buckets) for bucket_ids in hashed_ngrams
        )
        nonzero_buckets = np.flatnonzero(counts[1:]) + 1
        result["lang"] += [lang.as_py()] * len(nonzero_buckets)
        result["bucket"] += nonzero_buckets.tolist()
        result["n"] += counts[nonzero_buckets].tolist()
    return result


def _compute_span_log_likelihoods(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's log-likelihood in each language, and the number of spans per text."""
    data, offsets = _normalize_to_bytes(texts)
    n_spans = -(-np.diff(offsets) // SPAN_BYTES)
    starts = np.repeat(offsets[:-1], n_spans) + SPAN_BYTES * concat_ranges(0, n_spans)
    log_likelihoods = np.zeros((len(starts), weights.shape[1]))
    chunk_size = max(1, 2**13 // weights.shape[1])
    for i in range(0, len(starts), chunk_size):
        span_starts = starts[i : i + chunk_size]
        start = span_starts[0]
        end = starts[i + chunk_size] if i + chunk_size < len(starts) else len(data)
        chunk = data[start : end + max(GRAM_SIZES)]
        for bucket_ids in _hash_ngrams(chunk, offsets - start, len(weights)):
            log_probs = weights.take(bucket_ids[: end - start], axis=0)
            log_likelihoods[i : i + chunk_size] += np.add.reduceat(
                log_probs, span_starts - start
            )
    return log_likelihoods, n_spans


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(labels)))
    has_letter = _has_letter(texts)
    if model.languages and has_letter.true_count:
        log_likelihoods, n_spans = _compute_span_log_likelihoods(
            texts.filter(has_letter), model.weights
        )
        shares[has_letter.to_numpy(zero_copy_only=False), 1:] = estimate_mixtures(
            log_likelihoods, n_spans, penalty
        )
    rows, columns = np.nonzero(shares)
    order = np.lexsort((-shares[rows, columns], rows))
    offsets = sizes_to_offsets(np.count_nonzero(shares, axis=1))
    sorted_langs = labels.take(columns[order])
    sorted_shares = shares[rows, columns][order]
    mixture = to_struct_list_array(offsets, lang=sorted_langs, share=sorted_shares)
    top_lang = labels.take(shares.argmax(axis=1))
    return {
        "lang_pred": top_lang,
        "score": np.minimum(shares.max(axis=1), 1),
        "mixture": mixture,
    }
