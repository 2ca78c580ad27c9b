"""URL filtering with explicit allow and block rules, falling back to logistic regression on character n-grams."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import with_struct_fields
from riskweave.llm.labelled import SampleLimits, collect_sample
from riskweave.llm.linear import (
    LogisticModel,
    SparseRowMatrix,
    character_ngrams,
    fit_logistic,
    hashed_features,
)
from riskweave.llm.texts import map_text_blocks

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlTrainingSettings:
    """Training settings for the URL classifier.

    ``prior`` is the score of a URL with no known n-grams. It is fixed rather than fitted, because the labelled
    examples do not reflect the share of the web that should be blocked. N-grams are long because short ones cause
    false positives on names that merely resemble blocked ones.
    """

    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=2**21)
    ngram_sizes: tuple[int, ...] = (4, 5, 6, 7)
    hash_bits: int = 17
    penalty: float = 0.01
    prior: float = 0.05


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier."""

    training: UrlTrainingSettings
    classifier: LogisticModel

    def measure(self, urls: list[bytes]) -> dict[str, np.ndarray]:
        """Predict the probability that each URL, given as host plus path, should be blocked."""
        return {
            "block_score": self.classifier.probabilities(
                _extract_features(urls, self.training)
            )
        }


def fit_url_model(
    labelled_urls: DataFrame, settings: UrlTrainingSettings = UrlTrainingSettings()
) -> UrlModel:
    """Fit the classifier on a sample of ``url`` and ``blocked`` (0/1) rows, limited by ``settings.sample``.

    Rows with a null in either column are dropped. If there are no labelled URLs, every score equals the prior.
    """
    examples_df = labelled_urls.filter(F.col("url").isNotNull()).select(
        F.concat(*_extract_host_and_path().values()).alias("text"),
        F.col("blocked").cast("int").alias("label"),
    )
    urls, labels = collect_sample(examples_df, settings.sample)
    features = _extract_features(urls, settings)
    log_odds = math.log(settings.prior / (1 - settings.prior))
    return UrlModel(
        settings,
        fit_logistic(features, labels, settings.penalty, fixed_intercept=log_odds),
    )


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_above: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` from the ``url`` column, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, and block rules win ties. If no rule matches, ``rule`` is null and the URL is blocked when its score
    exceeds ``block_above``. Duplicate rows get the same verdict.
    """
    parsed_df = pages.withColumns(_extract_host_and_path())
    scored_df = with_struct_fields(
        parsed_df,
        map_text_blocks(
            model.measure, F.concat("host", "path").cast("binary"), "block_score double"
        ),
    )
    model_verdict = _verdict_struct(
        F.lit(None).cast("string"),
        F.when(F.col("block_score") > block_above, "block").otherwise("allow"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    )
    rule_verdicts = [
        F.when(
            _matches_rule(rule), _verdict_struct(F.lit(str(rule)), F.lit(rule.verdict))
        )
        for rule in sorted_rules
    ]
    return with_struct_fields(scored_df, F.coalesce(*rule_verdicts, model_verdict))


def _extract_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
    }


def _matches_rule(rule: UrlRule) -> Column:
    return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)


def _verdict_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _extract_features(
    urls: list[bytes], settings: UrlTrainingSettings
) -> SparseRowMatrix:
    """Hash host and path n-grams separately, padding each part with its delimiter so n-grams capture its boundaries."""
    parts = [url.lower().partition(b"/") for url in urls]
    host_ngrams = character_ngrams(
        [b"." + host + b"." for host, _, _ in parts], settings.ngram_sizes, field=0
    )
    path_ngrams = character_ngrams(
        [b"/" + path + b"/" for _, _, path in parts], settings.ngram_sizes, field=1
    )
    return hashed_features(len(urls), [*host_ngrams, *path_ngrams], settings.hash_bits)
