"""Toxicity scoring with a string-kernel support vector machine (SVM) and a Nystroem approximation.

Each text is split into sentences, and a sentence takes the margin of its highest-scoring word (the *witness*, in
multiple-instance learning terms). Words are compared with a subsequence kernel, so inflected spellings of an insult,
and those with gaps or extra characters, score similarly to the original.

The SVM is trained on labelled sentences. Document-level labels use multiple-instance learning (Andrews et al., 2002):
every sentence in a clean text is clean, and a toxic text has at least one toxic sentence, re-estimated on each pass.
Logistic calibration then converts a text's sentence margins into a probability.

Training runs on a bounded sample in a single task. Scoring is a single pass over whole texts, with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cordonlens.llm.batches import (
    MemoizedFunction,
    to_binary_array,
    byte_view,
    positions_to_rows,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    chunk_texts,
)
from cordonlens.llm.frames import CachedBroadcast, hint_shuffle_hash, text_bytes
from cordonlens.llm.string_kernel import KernelMachine, LandmarkIndex, SubsequenceKernel
from cordonlens.llm.words import Words
from cordonlens.runtime import create_literal_df, materialize

THRESHOLD = 0.3
_BATCH_BYTES = 4 << 20
_MAX_WORD_BYTES = 128
# Margin assigned to sentences with no words; also the lower bound on margins during calibration.
_NON_TOXIC_MARGIN = -1.0
_COMMON_WORD_RATIO = 30
_MIN_OCCURRENCES = 3
_MAX_AUGMENTED_WORD_LENGTH = 24
# Prior for the calibration coefficients, one per feature of `_build_calibration_features`.
_CALIBRATION_PRIOR = np.array([-3.0, 1.5, 1.0, 1.0, 2.0])
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "coefficients": _FLOAT_LIST_TYPE,
        "bias": pa.float64(),
        "curve": _FLOAT_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. The sample is capped at `max_texts` distinct texts and `max_bytes` per label.

    `clean_cost` and `toxic_cost` are per-sentence misclassification costs. Toxic sentences are much rarer, so they are
    weighted more heavily.
    """

    max_texts: int = 4000
    max_bytes: int = 6 << 20
    landmarks: int = 512
    kernel: SubsequenceKernel = SubsequenceKernel()
    clean_cost: float = 3.0
    toxic_cost: float = 12.0
    passes: int = 3
    witnesses_per_pass: int = 2500
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM that computes sentence margins, and the calibration coefficients that map them to a probability."""

    machine: KernelMachine
    curve: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.zeros(len(texts))
        for chunk in chunk_texts(texts, _BATCH_BYTES):
            tokens, offsets = _tokenize(texts[chunk])
            token_scores = self._rate_pieces(tokens)
            starts = _find_sentence_starts(
                token_scores.field("closes").to_numpy(zero_copy_only=False), offsets
            )
            margins = np.maximum.reduceat(
                token_scores.field("margin").to_numpy(), starts
            )
            scores[chunk] = _sigmoid(
                _build_calibration_features(
                    margins, positions_to_rows(offsets, starts), np.diff(offsets)
                )
                @ self.curve
            )
        return scores

    @cached_property
    def _rate_pieces(self) -> MemoizedFunction:
        def score_tokens(tokens: pa.Array) -> pa.Array:
            vocabulary, word_ids, ends_sentence = _normalize_tokens(tokens)
            return pa.StructArray.from_arrays(
                [
                    _compute_word_margins(self.machine, vocabulary)[word_ids],
                    ends_sentence,
                ],
                ["margin", "closes"],
            )

        return MemoizedFunction(score_tokens)


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on a seeded sample of the sentences or documents labelled 0 or 1 in `labels_df`.

    Other labels and null ids are ignored. Identical texts are deduplicated and treated as toxic if any copy is. If
    either class has no words, the result is a constant model that predicts the toxic rate (0 with no toxic labels).
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    texts_df = texts_df.withColumn("draw", F.xxhash64(F.lit(settings.seed), "text"))
    id_labels_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labelled_df = texts_df.select("id", "draw", F.length("text").alias("size")).join(
        hint_shuffle_hash(id_labels_df), "id"
    )
    deduped_df = (
        labelled_df.where(F.col("label").isin(0, 1))
        .groupBy("draw", "size")
        .agg(F.max("label").alias("label"))
    )
    sample_keys_df = _draw_sample(materialize(deduped_df), settings)
    sample_df = texts_df.join(F.broadcast(sample_keys_df), "draw").drop("id").distinct()

    def fit_model(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        model = fit_toxicity(
            table["text"],
            table["label"].to_numpy() == 1,
            table["weight"].to_numpy(),
            settings,
        )
        params = (
            model.machine.landmarks.words,
            model.machine.coefficients,
            model.machine.bias,
            model.curve,
        )
        return pa.table([[param] for param in params], schema=_MODEL_SCHEMA)

    model_rows = (
        sample_df.groupBy()
        .applyInArrow(fit_model, from_arrow_schema(_MODEL_SCHEMA))
        .collect()
    )
    if not model_rows:
        return _constant_model(0, settings)
    words, coefficients, bias, curve = model_rows[0]
    svm = KernelMachine(
        LandmarkIndex(settings.kernel, words), np.array(coefficients), bias
    )
    return ToxicityModel(svm, np.array(curve))


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a `score` column in [0, 1] and a `predicted` column that is 1 if `score >= threshold`, otherwise 0.

    Scores depend only on the text, so identical texts get the same score. Null text is scored as an empty string,
    which has no toxic sentences. The model is broadcast, and its size scales with the number of landmarks.
    """
    broadcast_model = CachedBroadcast(
        docs_df.sparkSession, ToxicityModel(model.machine, model.curve)
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(broadcast_model.value.scores(texts))

    scored_df = docs_df.withColumn("score", toxicity(text_bytes(text_col)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity(
    texts: pa.Array,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    settings: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Fit a model on an in-memory sample. Each weight is the number of labelled texts that the row represents."""
    keep_mask = _near_dedup_mask(texts, is_toxic)
    is_toxic = is_toxic[keep_mask]
    weights = weights[keep_mask]
    dataset = _SentenceDataset(texts.filter(keep_mask), is_toxic)
    margins = dataset.first_suspicions()
    pa.default_memory_pool().release_unused()
    if not all(dataset.witnesses(margins, label)[0].size for label in (True, False)):
        return _constant_model(weights @ is_toxic / max(1, weights.sum()), settings)

    witness_counts = np.zeros((2, len(dataset.vocabulary)))
    for _ in range(settings.passes):
        # Hard negatives accumulate across passes; toxic witnesses are reselected on each pass.
        witness_counts[1] = 0
        for label in (False, True):
            word_ids, counts = dataset.witnesses(margins, label)
            top_indices = np.argsort(-margins[word_ids], kind="stable")[
                : settings.witnesses_per_pass
            ]
            witness_counts[int(label), word_ids[top_indices]] = counts[top_indices]
        landmarks = LandmarkIndex(
            settings.kernel,
            dataset.vocabulary[
                _sample_landmark_words(witness_counts, margins, settings)
            ],
        )
        svm = KernelMachine.fit(
            landmarks,
            *_build_training_examples(dataset.vocabulary, witness_counts, settings)
        )
        margins = _compute_word_margins(svm, dataset.vocabulary)
    return ToxicityModel(
        svm,
        _fit_calibration_curve(
            dataset.evidence(margins), is_toxic, weights / weights.mean()
        ),
    )


def _constant_model(score: float, settings: ToxicityTrainingConfig) -> ToxicityModel:
    score = np.clip(score, 1e-9, 1 - 1e-9)
    constant_curve = np.append(
        np.log(score / (1 - score)), np.zeros(len(_CALIBRATION_PRIOR) - 1)
    )
    return ToxicityModel(
        KernelMachine(
            LandmarkIndex(settings.kernel, []), np.zeros(0), _NON_TOXIC_MARGIN
        ),
        constant_curve,
    )


class _SentenceDataset:
    """Labelled texts encoded as vocabulary indices, with sentence start offsets."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        tokens, self._offsets = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        self.vocabulary, word_ids, ends_sentence = _normalize_tokens(encoded.dictionary)
        self._words = word_ids[encoded.indices.to_numpy()]
        self._starts = _find_sentence_starts(
            ends_sentence[encoded.indices.to_numpy()], self._offsets
        )
        self._text = positions_to_rows(self._offsets, self._starts)
        self._toxic = is_toxic

    def first_suspicions(self) -> np.ndarray:
        """Compute initial word margins from how overrepresented their character 5-grams are in toxic texts.

        A margin is positive if the word's best log-likelihood ratio exceeds a multiple-comparison threshold.
        """
        vocab_size = len(self.vocabulary)
        doc_freqs = np.zeros((2, vocab_size))
        for label, (start, end) in zip(
            self._toxic, pairwise(self._offsets), strict=True
        ):
            doc_freqs[int(label), self._words[start:end]] += 1
        word_ids, ngrams = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for chunk in chunk_by_size(np.ones(vocab_size), 1 << 14):
            chunk_rows, hashes, _ = SubsequenceKernel(5, 0).features(
                self.vocabulary[chunk]
            )
            word_ids, ngrams = np.append(
                word_ids, chunk_rows.astype(np.int32) + chunk.start
            ), np.append(ngrams, hashes)
        ngrams = pa.array(ngrams).dictionary_encode().indices.to_numpy()
        clean_counts, toxic_counts = (
            np.bincount(ngrams, counts[word_ids]) for counts in doc_freqs
        )
        toxic_fraction = toxic_counts.sum() / max(
            1, toxic_counts.sum() + clean_counts.sum()
        )
        log_ratio = toxic_counts * np.log(_COMMON_WORD_RATIO) - (
            toxic_counts + clean_counts
        ) * np.log1p((_COMMON_WORD_RATIO - 1) * toxic_fraction)
        max_log_ratio = np.zeros(vocab_size)
        np.maximum.at(max_log_ratio, word_ids, log_ratio[ngrams])
        return max_log_ratio / np.log(2 + len(log_ratio)) - 1

    def witnesses(
        self, margins: np.ndarray, label: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the witness word ids for `label` and the number of texts in which each is a witness.

        Toxic texts contribute only their highest-scoring sentence and any others with a non-negative margin.
        """
        order = np.argsort(margins, kind="stable")
        witness_ids = order[
            np.maximum.reduceat(np.argsort(order)[self._words], self._starts)
        ]
        is_selected = (self._toxic[self._text] == label) & (
            self.vocabulary[witness_ids] != ""
        )
        if label:
            max_margins = np.full(len(self._toxic), -np.inf)
            np.maximum.at(max_margins, self._text, margins[witness_ids])
            is_selected &= margins[witness_ids] >= np.minimum(
                0, max_margins[self._text]
            )
        text_word_keys = np.unique(
            self._text[is_selected] * len(margins) + witness_ids[is_selected]
        )
        return np.unique(text_word_keys % max(1, len(margins)), return_counts=True)

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        return _build_calibration_features(
            np.maximum.reduceat(margins[self._words], self._starts),
            self._text,
            np.diff(self._offsets),
        )


def _draw_sample(deduped_df: DataFrame, settings: ToxicityTrainingConfig) -> DataFrame:
    """Sample texts stratified by label, returning their `draw` hash, `label` and `weight`."""
    rows = []
    for label, total in deduped_df.groupBy("label").count().collect():
        eligible_df = deduped_df.where(
            (F.col("label") == label) & (F.col("size") <= settings.max_bytes)
        )
        candidates = eligible_df.orderBy("draw").limit(settings.max_texts).toArrow()
        sample_keys = candidates["draw"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= settings.max_bytes
        ]
        rows += [(key, label, total / len(sample_keys)) for key in sample_keys.tolist()]
    return create_literal_df(
        deduped_df.sparkSession, rows, "draw long, label int, weight double"
    )


def _near_dedup_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that is False for near-duplicates of earlier texts with the same label.

    Keeping them would make their ordinary words appear predictive of the label.
    """
    seen = np.array([-1]).view(np.uint64)
    keep_mask = np.ones(len(texts), bool)
    for chunk in chunk_texts(texts, 1 << 19):
        shingles, offsets = Words.of(texts[chunk]).shingles(5)
        unique_hashes, first_indices = np.unique(
            shingles + np.repeat(is_toxic[chunk], np.diff(offsets)), return_index=True
        )
        positions = np.searchsorted(seen, unique_hashes)
        is_new = seen[positions] != unique_hashes
        keep_mask[chunk] = 2 * np.bincount(
            positions_to_rows(offsets, first_indices[is_new]),
            minlength=len(offsets) - 1,
        ) >= np.diff(offsets)
        seen = np.insert(seen, positions[is_new], unique_hashes[is_new])
    return keep_mask


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into tokens and return them with per-text offsets.

    Tokens keep their trailing punctuation and whitespace. Spaced-out letters ("w o r d") form a single token.
    """
    data, offsets = byte_view(texts)
    padded = np.append(data, np.zeros(1, np.uint8))
    is_text_start = np.zeros(len(padded), bool)
    is_text_start[offsets] = True
    boundaries = np.flatnonzero(
        is_text_start | ((padded > 0x20) & (np.roll(padded, 1) <= 0x20))
    )
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    first_byte = padded[boundaries[:-1]]
    second_byte = padded[boundaries[:-1] + 1]
    sizes = np.diff(boundaries)
    is_single_letter = is_letter[first_byte] & (
        (sizes == 1) | (~is_letter[second_byte] & (second_byte < 0x80))
    )
    is_spaced_letter = is_single_letter & (sizes == 2) & (second_byte == 0x20)
    boundaries = np.delete(
        boundaries,
        1
        + np.flatnonzero(
            is_spaced_letter[:-1]
            & is_single_letter[1:]
            & ~is_text_start[boundaries[1:-1]]
        ),
    )
    boundaries = _split_long_tokens(data, boundaries)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _split_long_tokens(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Add boundaries that split tokens longer than `_MAX_WORD_BYTES` without breaking UTF-8 characters."""
    n_splits = (np.diff(boundaries) - 1) // _MAX_WORD_BYTES
    long_indices = np.flatnonzero(n_splits)
    positions = np.repeat(
        boundaries[long_indices], n_splits[long_indices]
    ) + _MAX_WORD_BYTES * concat_ranges(1, n_splits[long_indices])
    for _ in range(3):
        positions -= data[positions] & 0xC0 == 0x80
    return np.insert(boundaries, np.searchsorted(boundaries, positions), positions)


def _normalize_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase tokens and strip non-alphanumeric characters.

    Returns the vocabulary, each token's vocabulary index, and whether each token ends a sentence.
    """
    try:
        decoded = tokens.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = pa.array(
            [token.decode(errors="ignore") for token in tokens.to_pylist()]
        )
    words = pc.replace_substring_regex(
        pc.utf8_lower(decoded), r"[^\pL\pN]+", ""
    ).dictionary_encode()
    ends_sentence = pc.match_substring_regex(decoded, r"[.!?]\s|\n")
    return tuple(
        array.to_numpy(zero_copy_only=False)
        for array in (words.dictionary, words.indices, ends_sentence)
    )


def _find_sentence_starts(ends_sentence: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts_sentence = np.append(True, ends_sentence)
    starts_sentence[offsets] = True
    return np.flatnonzero(starts_sentence[:-1])


def _compute_word_margins(svm: KernelMachine, words: np.ndarray) -> np.ndarray:
    # Round to float32 to hide floating-point noise in matrix products, which varies with a word's batch position.
    return np.where(words == "", _NON_TOXIC_MARGIN, svm.margins(words)).astype(
        np.float32
    )


def _sample_landmark_words(
    witness_counts: np.ndarray, margins: np.ndarray, settings: ToxicityTrainingConfig
) -> np.ndarray:
    """Sample up to half of the landmarks from each class's witnesses, weighted by frequency and margin."""
    random_draws = np.random.default_rng(settings.seed).exponential(
        size=witness_counts.shape[1]
    )
    sampled_ids = []
    for counts in witness_counts:
        word_ids = np.flatnonzero(counts)
        priority = (
            counts[word_ids]
            * np.exp(2 * np.minimum(margins[word_ids], 0))
            / random_draws[word_ids]
        )
        sampled_ids.append(word_ids[np.argsort(-priority)[: settings.landmarks // 2]])
    return np.union1d(*sampled_ids)


def _build_training_examples(
    vocabulary: np.ndarray, witness_counts: np.ndarray, settings: ToxicityTrainingConfig
) -> tuple:
    """Return the training words with their signed labels and misclassification costs.

    Frequent toxic witnesses are augmented by inserting a random letter at each interior position. These virtual
    examples (Schoelkopf et al., 1996) keep the decision boundary from overfitting to exact spellings.
    """
    rng = np.random.default_rng(settings.seed)
    examples = [
        (vocabulary[word_id], 2.0 * label - 1, witness_counts[label, word_id])
        for label, word_id in np.argwhere(witness_counts)
    ]
    for word, count in zip(vocabulary, witness_counts[1], strict=True):
        if count >= _MIN_OCCURRENCES and len(word) <= _MAX_AUGMENTED_WORD_LENGTH:
            for position in list(range(1, len(word))) * 2:
                letter = rng.choice(list(string.ascii_lowercase))
                examples.append(
                    (
                        word[:position] + letter + word[position:],
                        1.0,
                        count / len(word) / 2,
                    )
                )
    words, signs, counts = zip(*examples, strict=True)
    return (
        words,
        np.array(signs),
        np.where(np.array(signs) > 0, settings.toxic_cost, settings.clean_cost)
        * counts,
    )


def _build_calibration_features(
    margins: np.ndarray, text_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, top two sentence margins, and log-scaled toxic sentence count and density."""
    order = np.lexsort((-margins, text_ids))
    is_first = run_start_mask(text_ids[order])
    top_margins = np.full((2, len(n_words)), _NON_TOXIC_MARGIN)
    for rank, rows in enumerate(
        (order[is_first], order[np.roll(is_first, 1) & ~is_first])
    ):
        top_margins[rank, text_ids[rows]] = np.maximum(margins[rows], _NON_TOXIC_MARGIN)
    soft_counts = np.bincount(text_ids, np.clip(margins + 0.5, 0, 1), len(n_words))
    return np.column_stack(
        (
            np.ones(len(n_words)),
            *top_margins,
            np.log1p(soft_counts),
            np.log1p(100 * soft_counts / (n_words + 20)),
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression regularized towards the prior. Only the intercept may be negative."""
    is_free = np.ones(len(_CALIBRATION_PRIOR), bool)
    while True:
        design_matrix = features[:, is_free]
        prior = _CALIBRATION_PRIOR[is_free]
        # Using an upper bound on the Hessian guarantees that every step reduces the loss.
        inv_hessian_bound = np.linalg.inv(
            design_matrix.T @ (design_matrix * weights[:, None]) / 4
            + np.eye(len(prior))
        )
        coefficients, step = prior.copy(), np.inf
        while np.abs(step).max() > 1e-6:
            step = inv_hessian_bound @ (
                design_matrix.T
                @ (weights * (is_toxic - _sigmoid(design_matrix @ coefficients)))
                - (coefficients - prior)
            )
            coefficients += step
        curve = np.zeros(len(is_free))
        curve[is_free] = coefficients
        if curve[1:].min() >= 0:
            return curve
        is_free[1 + curve[1:].argmin()] = False
