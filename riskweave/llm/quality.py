"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed word and character n-grams."""

from dataclasses import dataclass
from itertools import batched
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import with_struct_fields
from riskweave.llm.labelled import (
    SampleLimits,
    collect_sample,
    sample_labelled_documents,
)
from riskweave.llm.linear import (
    LogisticModel,
    SparseRowMatrix,
    character_ngrams,
    fit_calibration,
    fit_logistic,
    hashed_features,
)
from riskweave.llm.texts import (
    combine_hashes,
    flatten,
    hash_all,
    map_text_blocks,
    text_bytes,
)

SYMBOLS = b"#*$%&|<>"

# Bytes to skip when counting the code points in words: ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_QUALITY_SCHEMA = ", ".join(
    [*(f"{signal} bigint" for signal in SIGNALS), "quality double"]
)

_TEXTS_PER_BLOCK = 64
_CHARACTERS_PER_WORD = 6


@dataclass(frozen=True)
class QualityTraining:
    """Training settings. Features are word unigrams, word bigrams and character n-grams of ``character_sizes``."""

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=8 * 2**20)
    character_sizes: tuple[int, ...] = (1, 2, 3)
    hash_bits: int = 17
    penalty: float = 0.05
    folds: int = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Fixed thresholds a document must meet to pass the filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the calibration model that converts its margins to probabilities."""

    training: QualityTraining
    classifier: LogisticModel
    calibration: LogisticModel

    def measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Compute the heuristic signals and the probability of high quality for each text."""
        words = _HashedWords(texts)
        margins = self.classifier.margins(
            _extract_features(texts, words, self.training)
        )
        counts = {
            "n_words": np.bincount(words.rows, minlength=len(texts)),
            "word_chars": [
                len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": np.bincount(
                words.rows[words.repeated], minlength=len(texts)
            ),
        }
        quality = self.calibration.probabilities(margins[:, None])
        return {
            name: np.asarray(values, np.int64) for name, values in counts.items()
        } | {"quality": quality}


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: QualityTraining = QualityTraining()
) -> QualityModel:
    """Fit on a sample of the documents covered by ``labels`` (doc_id, quality 0/1), capped by ``config.sample``.

    Fits one regression per cross-validation fold. The classifier averages their coefficients, and the calibration
    is fitted on the out-of-fold margins. With only one label class, all predictions are biased towards that class.
    With no labels, every quality score is 0.5 and only the heuristic rules filter documents.
    """
    texts, targets = collect_sample(
        sample_labelled_documents(documents, labels, "quality", config.sample),
        config.sample,
    )
    blocks = list(map(list, batched(texts, _TEXTS_PER_BLOCK))) or [[]]
    features = SparseRowMatrix.stacked(
        [_extract_features(block, _HashedWords(block), config) for block in blocks]
    )
    fold_models, margins = [], np.zeros(len(texts))
    for fold in range(config.folds):
        held_out = np.arange(len(texts)) % config.folds == fold
        fold_models.append(
            fit_logistic(features[~held_out], targets[~held_out], config.penalty)
        )
        margins[held_out] = fold_models[-1].margins(features[held_out])
    classifier = LogisticModel(
        np.mean([m.weights for m in fold_models], axis=0),
        fmean(m.intercept for m in fold_models),
    )
    return QualityModel(config, classifier, fit_calibration(margins[:, None], targets))


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality signals and filter flags to each document, computed in Arrow batches without a shuffle.

    - ``n_words`` and ``word_chars``: number of words and number of code points in those words
    - ``n_symbols``: number of characters that are in SYMBOLS
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in a trigram that occurs more than once in the text
    - ``quality``: calibrated probability that the text is high quality
    - ``base_failed``: true if the text has too few words or too many repeated words
    - ``kept``: true if ``base_failed`` is false and ``quality`` is at or above the minimum

    Null or empty texts have zero counts, so they fail the minimum word count. Duplicate rows get the same result.
    """
    scored_df = with_struct_fields(
        documents, map_text_blocks(model.measure, text_bytes(), _QUALITY_SCHEMA)
    )
    too_short = F.col("n_words") < thresholds.min_words
    failed = too_short | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    return scored_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("quality") >= thresholds.min_quality),
        }
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``with_quality`` marks as ``kept``, with their original columns unchanged."""
    packed_df = documents.select(F.struct("*").alias("row"), "text")
    return with_quality(packed_df, model, thresholds).filter("kept").select("row.*")


class _HashedWords:
    """Word and bigram hashes for a block of texts, with a mask of the words in repeated trigrams."""

    def __init__(self, texts: list[bytes]):
        self.rows, self.hashes = flatten([hash_all(text.split()) for text in texts])
        self.pairs = combine_hashes(self.hashes[:-1], self.hashes[1:])
        starts = np.flatnonzero(self.rows[:-2] == self.rows[2:])
        trigrams = combine_hashes(
            self.pairs[starts], self.hashes[starts + 2]
        ) + self.rows[starts].astype(np.uint64)
        _, inverse, counts = np.unique(
            trigrams, return_inverse=True, return_counts=True
        )
        self.repeated = np.zeros(len(self.rows), bool)
        self.repeated[starts[counts[inverse] > 1, None] + np.arange(3)] = True


def _extract_features(
    texts: list[bytes], words: _HashedWords, config: QualityTraining
) -> SparseRowMatrix:
    """Build hashed n-gram features. Repeated word trigrams share one column, as their content varies between texts.

    Each repeated word is weighted by roughly its number of character n-grams, which would otherwise dominate.
    """
    repeat_rows = np.repeat(
        words.rows[words.repeated], _CHARACTERS_PER_WORD * len(config.character_sizes)
    )
    same_text = words.rows[:-1] == words.rows[1:]
    ngrams = [
        (words.rows, words.hashes.astype(np.uint32)),
        (words.rows[1:][same_text], words.pairs[same_text].astype(np.uint32)),
        (repeat_rows, np.zeros(len(repeat_rows), np.uint32)),
        *character_ngrams(texts, config.character_sizes),
    ]
    return hashed_features(len(texts), ngrams, config.hash_bits)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
