"""Toxicity scoring by compression distance: a window is toxic if a dictionary of toxic text compresses it better.

One zstandard dictionary is trained on the most toxic passages of toxic documents, and another on passages of ordinary
documents. Both learn the language's common words, so only the difference in compressed size separates the classes.

On raw text, spurious matches of a few characters outweigh the rare words that matter. Text is therefore first encoded
as eight-byte hash codes of its words and their stems, so that a match is always a whole term. Every word gets the
same number of codes, so that a short insult saves as many bytes as a long one.
"""

import random
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.labelled import (
    SampleLimits,
    collect_sample,
    sample_labelled_documents,
)
from riskweave.llm.linear import LogisticModel, fit_calibration
from riskweave.llm.ragged import iter_block_slices, apply_arrow_iter_udf
from riskweave.llm.texts import hash_all, mix64, text_bytes

_CODE_BYTES = 8

# Windows are deduplicated within blocks of this size, so each is compressed once per block.
_BLOCK_BYTES = 2**22

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# zstandard stores a block uncompressed unless it saves several bytes, and finds no match in the last eight bytes.
# A compressible prefix and trailing padding ensure that every match affects the compressed size.
_LEAD, _TAIL = b"\1" * 32, b"\2" * 8

# The trainer truncates the top-scoring segments to fit the dictionary header. This decoy is oversampled to rank first.
_DECOY = random.Random(0).randbytes(240)

# Repeating a term this many times ensures that it is included in the ordinary dictionary.
_CONTEXT_TERM_WEIGHT = 50

# Windows are graded on whether the toxic dictionary saves at least two terms' worth of bytes. Anything less is noise.
_SAVING_THRESHOLDS = np.array([15.5])


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings for dictionary training and calibration.

    A passage is ``passage_words`` words long. A toxic passage surrounds a term that is at least ``min_lift`` times as
    frequent in toxic documents as in ordinary ones, with a G-test statistic of at least ``min_g_statistic`` (15.1 is
    p = 0.0001). The toxic dictionary is sized for these terms plus ``spare_bytes``, and both dictionaries are capped
    at ``dictionary_bytes``. A stem is the first 1 to 7 bytes of a word. Windows are short because, in a long window,
    the ordinary dictionary's savings on the other words mask an insult.
    """

    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=24 * 2**20)
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    window_words: int = 1
    passage_words: int = 3
    ordinary_passages: int = 30_000
    spare_bytes: int = 4096
    dictionary_bytes: int = 2**16
    min_lift: float = 20.0
    min_g_statistic: float = 15.1
    folds: int = 3

    @property
    def word_bytes(self) -> int:
        """The encoded size of one word in bytes."""
        return (len(self.stem_bytes) + 1) * _CODE_BYTES


@dataclass(frozen=True)
class CompressionDictionaries:
    """A zstandard dictionary for each class."""

    toxic: bytes
    ordinary: bytes

    def savings(
        self, windows: Sequence[Sequence[bytes]], settings: ToxicityTrainingSettings
    ) -> np.ndarray:
        """Return each window's compressed size with the ordinary dictionary minus its size with the toxic one."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        padded = (
            _LEAD + codes + _TAIL for codes in _encode_passages(windows, settings)
        )
        return np.fromiter(
            (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in padded
            ),
            np.intp,
        )

    def grade_windows(
        self, texts: list[bytes], settings: ToxicityTrainingSettings
    ) -> list[np.ndarray]:
        """Grade each window of each text by the number of thresholds that its compression savings exceed."""
        window_to_id = defaultdict(count().__next__)
        windows_by_text = (
            batched(_tokenize(text), settings.window_words) for text in texts
        )
        ids_by_text = [
            np.fromiter(map(window_to_id.__getitem__, windows), np.int32)
            for windows in windows_by_text
        ]
        grades = _SAVING_THRESHOLDS.searchsorted(
            self.savings(list(window_to_id), settings)
        ).astype(np.uint8)
        return [grades[window_ids] for window_ids in ids_by_text]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the dictionaries, a log-likelihood ratio per window grade, and the probability calibration."""

    training: ToxicityTrainingSettings
    dictionaries: CompressionDictionaries
    grade_weights: np.ndarray
    calibration: LogisticModel

    def measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Predict the probability that each text is toxic."""
        grades = self.dictionaries.grade_windows(texts, self.training)
        is_scorable = np.array(
            [len(text_grades) > 0 for text_grades in grades], bool
        ) & bool(self.dictionaries.toxic)
        return {
            "toxicity": np.where(
                is_scorable,
                self.calibration.probabilities(
                    _compute_evidence_scores(grades, self.grade_weights)
                ),
                0.0,
            )
        }


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train on a sample of the documents listed in ``labels`` (doc_id, toxic 0/1), limited by ``settings.sample``.

    Grade weights and probability calibration are fitted out of fold, on windows compressed with dictionaries trained
    on the other folds. If no discriminative term is found, such as when a class has no examples, all scores are 0.
    """
    texts, targets = collect_sample(
        sample_labelled_documents(documents, labels, "toxic", settings.sample),
        settings.sample,
    )
    terms = [
        _hash_terms(list(set(_tokenize(text))), settings.stem_bytes) for text in texts
    ]
    fold_ids = np.arange(len(texts)) % settings.folds

    def train_excluding_fold(fold: int) -> CompressionDictionaries:
        ordinary_rows, toxic_rows = (
            np.flatnonzero((targets == label) & (fold_ids != fold)) for label in (0, 1)
        )
        toxic_terms = _find_discriminative_terms(
            *(
                _count_terms([terms[row] for row in rows])
                for rows in (toxic_rows, ordinary_rows)
            ),
            settings,
        )
        return _train_dictionaries(
            [texts[row] for row in toxic_rows],
            [texts[row] for row in ordinary_rows],
            toxic_terms,
            settings,
        )

    grades = [np.empty(0, np.intp)] * len(texts)
    for fold in range(settings.folds):
        grades[fold :: settings.folds] = train_excluding_fold(fold).grade_windows(
            texts[fold :: settings.folds], settings
        )
    weights = _fit_grade_weights(grades, targets)
    return ToxicityModel(
        settings,
        train_excluding_fold(-1),
        weights,
        fit_calibration(_compute_evidence_scores(grades, weights), targets),
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, toxic_from: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag (score >= ``toxic_from``), without a shuffle.

    The score depends only on the text and is based on its most toxic span, regardless of that span's position or the
    length of the remaining text. Null texts and texts without words score 0.
    """

    def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for block in iter_block_slices(texts, _BLOCK_BYTES):
            yield pa.array(model.measure(texts[block].to_pylist())["toxicity"])

    scored_df = documents.withColumn(
        "toxicity", apply_arrow_iter_udf(score_batch, text_bytes(), "double")
    )
    return scored_df.withColumn("is_toxic", F.col("toxicity") >= toxic_from)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_terms(words: list[bytes], stem_bytes: tuple[int, ...]) -> np.ndarray:
    """Return each word's stem hashes followed by its own hash. Short words use the whole word for missing stems."""
    prefixes = np.array(words, f"S{_CODE_BYTES}").view("<u8")[:, None]
    word_hashes = hash_all(words)[:, None]
    stem_bits = 8 * np.array(stem_bytes, np.uint64)
    stems = np.where(
        prefixes >> stem_bits > 0,
        prefixes & ((1 << stem_bits) - 1),
        word_hashes + stem_bits,
    )
    return np.column_stack([mix64(stems), word_hashes]).ravel()


def _encode_passages(
    passages: Sequence[Sequence[bytes]], settings: ToxicityTrainingSettings
) -> Iterator[bytes]:
    codes = _hash_terms(
        list(chain.from_iterable(passages)), settings.stem_bytes
    ).tobytes()
    offsets = accumulate(
        (len(words) * settings.word_bytes for words in passages), initial=0
    )
    return (codes[start:end] for start, end in pairwise(offsets))


def _count_terms(terms_by_document: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Count terms across documents. Per document, a word counts once and a stem once per distinct word it prefixes."""
    return np.unique(
        np.concatenate([np.empty(0, np.uint64), *terms_by_document]), return_counts=True
    )


def _find_discriminative_terms(
    positive: tuple[np.ndarray, np.ndarray],
    negative: tuple[np.ndarray, np.ndarray],
    settings: ToxicityTrainingSettings,
) -> np.ndarray:
    """Select positive-class terms by lift and G-test. Labels are per document, so these locate the relevant text."""
    (terms, n_pos), (negative_terms, negative_counts) = positive, negative
    if not len(terms) or not len(negative_terms):
        return terms[:0]
    lookup_idx = negative_terms.searchsorted(terms).clip(max=len(negative_terms) - 1)
    n_neg = np.where(
        negative_terms[lookup_idx] == terms, negative_counts[lookup_idx], 0
    )
    prior = n_pos.sum() / (n_pos.sum() + negative_counts.sum())
    has_min_lift = n_pos * (1 - prior) >= settings.min_lift * n_neg * prior
    terms = terms[has_min_lift]
    n_pos = n_pos[has_min_lift]
    n_neg = n_neg[has_min_lift]
    total = n_pos + n_neg
    g_statistic = 2 * (
        n_pos * np.log(n_pos / total / prior)
        + n_neg * np.log(n_neg.clip(min=1) / total / (1 - prior))
    )
    return terms[g_statistic >= settings.min_g_statistic]


def _train_dictionaries(
    toxic_texts: list[bytes],
    ordinary_texts: list[bytes],
    toxic_terms: np.ndarray,
    settings: ToxicityTrainingSettings,
) -> CompressionDictionaries:
    """Train both dictionaries. Benign context terms leak into the toxic one, so the ordinary one learns them too."""
    passages = list(
        _encode_passages(
            _extract_term_passages(toxic_texts, toxic_terms, settings), settings
        )
    )
    toxic_dict = _train_dictionary(
        passages,
        min(toxic_terms.nbytes + settings.spare_bytes, settings.dictionary_bytes),
        settings,
    )
    dict_codes = np.ndarray(
        max(len(toxic_dict) - _CODE_BYTES + 1, 0), np.uint64, toxic_dict, strides=1
    )
    words = np.unique(
        np.frombuffer(b"".join(passages), np.uint64).reshape(
            -1, len(settings.stem_bytes) + 1
        ),
        axis=0,
    )
    is_context = np.isin(words, dict_codes) & ~np.isin(words, toxic_terms)
    context_samples = [
        codes[mask].tobytes()
        for codes, mask in zip(words, is_context, strict=True)
        if mask.sum() > 1
    ]
    ordinary_samples = [
        *_encode_passages(_sample_passages(ordinary_texts, settings), settings),
        *context_samples * _CONTEXT_TERM_WEIGHT,
    ]
    return CompressionDictionaries(
        toxic_dict,
        _train_dictionary(ordinary_samples, settings.dictionary_bytes, settings),
    )


def _extract_term_passages(
    texts: list[bytes], terms: np.ndarray, settings: ToxicityTrainingSettings
) -> list[list[bytes]]:
    passages, width = [], settings.passage_words
    for words in map(_tokenize, texts):
        matches = np.flatnonzero(
            np.isin(_hash_terms(words, settings.stem_bytes), terms)
        )
        starts = (
            np.unique(matches * _CODE_BYTES // settings.word_bytes) - width // 2
        ).clip(min=0)
        passages += [words[start : start + width] for start in starts]
    return passages


def _sample_passages(
    texts: list[bytes], settings: ToxicityTrainingSettings
) -> list[list[bytes]]:
    rng = random.Random(0)
    n_per_text = -(-settings.ordinary_passages // max(len(texts), 1))
    starts = (
        (words, rng.randrange(len(words)))
        for words in filter(None, map(_tokenize, texts))
        for _ in range(n_per_text)
    )
    return [words[start : start + settings.passage_words] for words, start in starts]


def _train_dictionary(
    passages: list[bytes], size: int, settings: ToxicityTrainingSettings
) -> bytes:
    """Train a dictionary of about ``size`` content bytes in passage-length segments. Empty input gives empty bytes."""
    if not passages:
        return b""
    samples = [*passages, *[_DECOY] * (len(passages) // 3 + 16)]
    random.Random(0).shuffle(samples)
    options = {
        "k": settings.passage_words * settings.word_bytes,
        "d": _CODE_BYTES,
        "split_point": 1.0,
    }
    return zstandard.train_dictionary(
        size + 2 * len(_DECOY), samples, **options
    ).as_bytes()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor with a raw-content dictionary, since byte frequencies are uninformative for hash codes."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=6, hash_log=17)
    padding = bytes(_CODE_BYTES)
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _fit_grade_weights(grades: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Estimate each grade's log-likelihood ratio for toxic versus ordinary documents. Unseen grades get weight 0."""
    counts = np.zeros((2, len(_SAVING_THRESHOLDS) + 1))
    for text_grades, label in zip(grades, labels, strict=True):
        counts[label] += np.bincount(text_grades, minlength=counts.shape[1])
    totals = counts.sum(axis=1, keepdims=True).clip(min=1)
    ordinary_likelihood, toxic_likelihood = counts / totals + 1 / totals.max()
    return np.log(toxic_likelihood / ordinary_likelihood)


def _compute_evidence_scores(
    grades: list[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum subarray sum of window weights, minus the chance baseline, on a log scale.

    For n ordinary windows, the maximal segment score is about log(n) (Karlin and Altschul, 1990).
    """
    evidence = np.zeros((len(grades), 1))
    for row, text_grades in enumerate(grades):
        prefix_sums = np.append(0, weights[text_grades].cumsum())
        evidence[row] = (
            prefix_sums - np.minimum.accumulate(prefix_sums)
        ).max() - np.log(len(prefix_sums))
    return np.log1p(np.logaddexp(0, evidence))
