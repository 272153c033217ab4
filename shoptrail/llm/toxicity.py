"""Detect toxic passages as maximal scoring segments and use them to score documents.

Each word is scored by its log-odds of coming from a toxic document. The Ruzzo-Tompa algorithm
(1999) finds all maximal scoring segments in linear time. Under the extreme value distribution of
Karlin and Altschul (1990), a clean text of n words is expected to contain
`rate * n * exp(-decay * s)` segments scoring at least s. This *E-value* corrects for chance matches
in long texts. The document score is a logistic function of its segments' combined surprisal.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A-Z is lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    size,
    sqrt,
    transform,
    xxhash64,
)

from shoptrail.functions.numbers import total
from shoptrail.llm.arrays import (
    find_in_sorted,
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices_at,
    parent_indices,
    find_run_offsets,
)
from shoptrail.llm.batches import Columns, map_text_features, map_slices, text_bytes
from shoptrail.llm.filtering import filter_by_text
from shoptrail.llm.tables import read_corpus_table, in_fold
from shoptrail.llm.words import ALPHANUMERIC_TABLE, rolling_hashes, split_words
from shoptrail.operators.joins import balanced_join
from shoptrail.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

MAX_EXAMPLES = 50_000
MAX_TERMS = 100_000
SIGNIFICANCE = 0.05
MIN_TOXIC_PROBABILITY = 0.5

# Mixture prior: most words occur in toxic and clean documents at the base rate. One in a thousand
# is offensive, and its toxic/clean split follows a Dirichlet distribution with these pseudocounts.
OFFENSIVE_SHARE = 0.001
TOXIC_PRIOR, CLEAN_PRIOR = 9.0, 0.5

# Words scoring below MIN_WORD_SCORE share a single background score. The tail distribution is
# fitted on segments scoring at least MIN_SEGMENT_SCORE.
MIN_WORD_SCORE = 0.1
MIN_SEGMENT_SCORE = 1.0

_NUM_SIGNATURES = 3
_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<first_word:long,n_words:long,score:double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, their positive scores, and the negative score for all other words."""

    terms: np.ndarray
    scores: np.ndarray
    ordinary: float


@dataclass(frozen=True)
class TailDistribution:
    """Exponential tail of segment scores in clean text: segments per word and score decay rate."""

    rate: float
    decay: float

    def log_e_value(self, segment: Column) -> Column:
        excess = segment["score"] - MIN_SEGMENT_SCORE
        return log(self.rate * col("n_words")) - self.decay * excess

    def surprise(self) -> Column:
        """Return a row's surprisal: log1p of the sum of log(1 + 1 / E-value) over its segments."""

        def add_segment(acc: Column, segment: Column) -> Column:
            log_e = self.log_e_value(segment)
            return acc + greatest(-log_e, lit(0.0)) + log1p(exp(-F.abs(log_e)))

        return log1p(aggregate("segments", lit(0.0), add_segment))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a logistic mapping from surprisal to probability."""

    lexicon: Lexicon
    tail: TailDistribution
    intercept: float
    slope: float

    def chance(self) -> Column:
        """Return the probability that a row is toxic, given its `n_words` and `segments`."""
        return 1 / (1 + exp(-self.intercept - self.slope * self.tail.surprise()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model of at most `max_terms` words on at most `max_examples` labelled documents.

    Examples are sampled by a hash of `doc_id`. Labels with a null `doc_id` or `toxic` are ignored,
    and a document with several labels is toxic if any of them is. Near-duplicate examples are
    approximately deduplicated. Without toxic examples, nothing is predicted to be toxic.
    """
    with short_lived_scratch(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        terms, n_toxic, n_clean, sizes = _count_terms(examples, max_terms)
        # Use leave-one-out counts to score examples for calibration.
        segmented = materialize(
            _scan_segments(
                examples.filter("toxic"),
                _build_lexicon(terms, n_toxic - 1, n_clean, sizes),
            ).union(
                _scan_segments(
                    examples.filter("NOT toxic"),
                    _build_lexicon(terms, n_toxic, n_clean - 1, sizes),
                )
            )
        )
        tail = _fit_tail(segmented.filter("NOT toxic"))
        calibration_data = segmented.select(tail.surprise(), "toxic").toArrow()
    coefficients = _fit_logistic(
        *(column.to_numpy() for column in calibration_data.columns)
    )
    return ToxicityModel(
        _build_lexicon(terms, n_toxic, n_clean, sizes), tail, *coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return each row's `doc_id`, toxicity probability (`score`), `predicted` and `passages`.

    Passages are the segments whose `e_value` is at most `significance`, with zero-based word
    positions. Null or empty text has no passages and gets the lowest score. Each row is scored on
    its text alone. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    with_e_values = transform(
        "segments",
        lambda seg: seg.withField("e_value", exp(model.tail.log_e_value(seg))),
    )
    return _scan_segments(docs.select("doc_id", text_bytes()), model.lexicon).select(
        "doc_id",
        model.chance().alias("score"),
        (model.chance() >= MIN_TOXIC_PROBABILITY).cast("int").alias("predicted"),
        F.filter(with_e_values, lambda seg: seg["e_value"] <= significance).alias(
            "passages"
        ),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    extract_segments = partial(_extract_segments, lexicon=model.lexicon)
    return filter_by_text(
        docs, extract_segments, _SEGMENTS_SCHEMA, model.chance() < MIN_TOXIC_PROBABILITY
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with one of five label folds held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def find_maximal_segments(
    sum_before: list[float], sum_after: list[float]
) -> Iterator[tuple[int, int]]:
    """Return the indices of the first and last positive score in each maximal segment.

    The arguments are the cumulative sums of all scores just before and after each positive score.
    """
    starts, ends, predecessors = [], [], []
    for end in range(len(sum_before)):
        start, prev = end, len(starts) - 1
        while True:
            # Each segment points to the nearest earlier segment with a lower starting sum, which
            # keeps the algorithm linear.
            while prev >= 0 and sum_before[starts[prev]] >= sum_before[start]:
                prev = predecessors[prev]
            if prev < 0 or sum_after[ends[prev]] >= sum_after[end]:
                break
            merge_idx = prev
            start = starts[prev]
            prev = predecessors[prev]
            del starts[merge_idx:], ends[merge_idx:], predecessors[merge_idx:]
        starts.append(start)
        ends.append(end)
        predecessors.append(prev)
    return zip(starts, ends)


def _scan_segments(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return map_text_features(
        df, partial(_extract_segments, lexicon=lexicon), _SEGMENTS_SCHEMA
    )


def _extract_segments(texts: pa.Array, lexicon: Lexicon) -> Columns:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    word_idx, term_idx = find_in_sorted(lexicon.terms, words.hashes())
    doc_idx = parent_indices_at(words.offsets, word_idx)
    segments = [[] for _ in range(len(texts))]
    for start, end in pairwise(find_run_offsets(doc_idx)):
        pos = word_idx[start:end] - words.offsets[doc_idx[start]]
        scores = lexicon.scores[term_idx[start:end]]
        sum_after = np.cumsum(scores) + (pos - np.arange(len(pos))) * lexicon.ordinary
        sum_before, sum_after, pos = (
            (sum_after - scores).tolist(),
            sum_after.tolist(),
            pos.tolist(),
        )
        segments[doc_idx[start]] = [
            (pos[first], pos[last] - pos[first] + 1, score)
            for first, last in find_maximal_segments(sum_before, sum_after)
            if (score := sum_after[last] - sum_before[first]) >= MIN_SEGMENT_SCORE
        ]
    return {"n_words": words.counts, "segments": segments}


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled texts and drop near-duplicates within each class by MinHash."""
    labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    sampled_labels = labels_by_doc.agg(F.max(col("toxic") == 1).alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", text_bytes()).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    minhashes = map_text_features(texts, _compute_minhashes, "signatures array<long>")
    minhashes = materialize(
        minhashes.selectExpr("doc_id", "toxic", "explode(signatures) AS signature")
    )
    buckets = minhashes.groupBy("toxic", "signature").agg(
        F.min("doc_id").alias("earliest")
    )
    duplicates = balanced_join(minhashes, buckets, ["signature", "toxic"]).filter(
        "earliest < doc_id"
    )
    return texts.join(
        broadcast(materialize(duplicates.select("doc_id"))), "doc_id", "anti"
    )


def _compute_minhashes(texts: pa.Array) -> Columns:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    starts, offsets = words.gram_starts(5)
    shingles = rolling_hashes(words.hashes(), 5)[starts]
    has_shingles = np.diff(offsets) > 0
    doc_starts = offsets[:-1][has_shingles]
    minhashes = [
        np.minimum.reduceat(mix64(shingles + seed), doc_starts)
        for seed in range(_NUM_SIGNATURES)
    ]
    values = np.column_stack(minhashes).ravel().view(np.int64)
    return {
        "signatures": to_list_array(
            values, sizes_to_offsets(has_shingles * _NUM_SIGNATURES)
        )
    }


def _count_terms(examples: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Select up to `limit` terms that are most overrepresented in toxic examples.

    Returns the sorted term hashes, their toxic and clean document frequencies, and the smoothed
    per-class totals over all terms.
    """
    counts = map_slices(
        examples, _count_batch_terms, "term long, toxic long, clean long", 2**23
    )
    sums = {name: total(name) for name in ("toxic", "clean")}
    counts, metrics = materialize_with_metrics(
        counts.groupBy("term").agg(*(expr.alias(name) for name, expr in sums.items())),
        **sums,
    )
    sizes = np.array([metrics["toxic"], metrics["clean"]]) + 1.0
    expected = (col("toxic") + col("clean")) * float(sizes[0] / sizes.sum())
    candidates = counts.filter(col("toxic") > greatest(expected, lit(1)))
    pearson_residual = (col("toxic") - expected) / sqrt(expected)
    top_terms = (
        candidates.orderBy(pearson_residual.desc(), "term").limit(limit).toArrow()
    )
    terms, n_toxic, n_clean = (column.to_numpy() for column in top_terms.columns)
    order = np.argsort(terms.view(np.uint64))
    return terms.view(np.uint64)[order], n_toxic[order], n_clean[order], sizes


def _count_batch_terms(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_idx = parent_indices(words.offsets)[order]
    unique_idx = find_run_offsets(hashes, doc_idx)[:-1]
    term_offsets = find_run_offsets(hashes[unique_idx])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    n_toxic = np.add.reduceat(
        is_toxic[doc_idx[unique_idx]], term_offsets[:-1], dtype=np.int64
    )
    terms = hashes[unique_idx[term_offsets[:-1]]].view(np.int64)
    return {"term": terms, "toxic": n_toxic, "clean": np.diff(term_offsets) - n_toxic}


def _build_lexicon(
    terms: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray, sizes: np.ndarray
) -> Lexicon:
    """Score terms by their posterior predictive log-odds of toxicity, relative to the base rate."""
    n_clean = np.maximum(n_clean, 0)
    base_rate = sizes[0] / sizes.sum()
    alpha = n_toxic + TOXIC_PRIOR
    beta = n_clean + CLEAN_PRIOR
    log_lik_offensive = _log_beta(alpha, beta) - _log_beta(TOXIC_PRIOR, CLEAN_PRIOR)
    log_lik_background = n_toxic * np.log(base_rate) + n_clean * np.log1p(-base_rate)
    p_offensive = _sigmoid(
        log_lik_offensive - log_lik_background + np.log(OFFENSIVE_SHARE)
    )
    p_toxic = p_offensive * alpha / (alpha + beta) + (1 - p_offensive) * base_rate
    scores = np.log(p_toxic / (1 - p_toxic) * sizes[1] / sizes[0])
    mask = scores >= MIN_WORD_SCORE
    background_score = np.log1p(-n_toxic[mask].sum() / sizes[0]) - np.log1p(
        -n_clean[mask].sum() / sizes[1]
    )
    return Lexicon(
        terms[mask], scores[mask], min(float(background_score), -OFFENSIVE_SHARE)
    )


def _fit_tail(clean_examples: DataFrame) -> TailDistribution:
    """Fit the exponential tail. A pseudocount shrinks the decay toward its theoretical value, 1."""
    doc_excess = aggregate(
        "segments.score", lit(0.0), lambda acc, x: acc + x - MIN_SEGMENT_SCORE
    )
    sums = clean_examples.agg(
        total("n_words"), total(size("segments")), total(doc_excess)
    )
    n_words, n_segments, excess = sums.first()
    return TailDistribution(
        rate=(n_segments + 1) / (n_words + 1), decay=(n_segments + 1) / (excess + 1)
    )


def _fit_logistic(surprisal: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit the intercept and slope with Platt scaling.

    Weak L2 regularization shrinks them toward a prior that predicts clean unless surprisal is high.
    """
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([np.ones(len(is_toxic)), surprisal])
    prior, l2_reg = np.array([-3, 1]), 0.01

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, log_odds).sum() - targets @ log_odds
        return log_loss + l2_reg / 2 * ((weights - prior) ** 2).sum()

    weights, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_reg * np.eye(2)
        step = np.linalg.solve(
            hessian, (targets - probs) @ features - l2_reg * (weights - prior)
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return [float(weights[0]), max(float(weights[1]), 0.0)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)
