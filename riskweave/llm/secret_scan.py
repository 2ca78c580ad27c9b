"""Secret scanning: high-recall regexes find candidate credentials, and a random forest filters out false positives.

The forest is trained with MLlib and compiled to a SQL expression, so scans run entirely in the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.llm.frames import DOC_KEY_COLUMNS, identity, alias_columns
from riskweave.llm.labelled import sample_by_hash

CONTEXT_CHARACTERS = 48

# Keywords that indicate a password, any credential, a harmless identifier and a placeholder value, respectively.
_PASSWORD_WORDS = "password|passwd|passphrase|pwd|(?<![a-z])pass"
_SECRET_WORDS = f"{_PASSWORD_WORDS}|secret|token|key|credentials?|authorization|bearer"
_IDENTIFIER_WORDS = (
    "commit|revision|checksum|digest|hash|md5|sha1|sha256|etag|uuid|id|order|invoice"
)
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"

# Documented token prefixes for AWS, GitHub, GitLab, Slack, Stripe, Google and JSON Web Tokens.
_ISSUER_PREFIXES = "AKIA|ASIA|gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza|eyJ"

# Path keywords, matched as whole words, that suggest example data and real configuration, respectively.
_EXAMPLE_PATHS = (
    "tests?|testdata|specs?|examples?|samples?|fixtures?|mocks?|docs?(?=/)|readme"
)
_SETTINGS_PATHS = "env|configs?|configuration|settings|secrets?|credentials?|deploy|deployment|ya?ml|ini|properties"

# Common words in placeholders and identifiers. Training adds frequent words from the corpus's own languages.
BASE_DICTIONARY = tuple("""
    abstract access account admin api builder change client config connection default element error example factory
    file get handler here insert key list manager name none null password placeholder provider redacted replace request
    response secret server service set string test todo token user value your
    """.split())

# Value prefixes: an assignment, CLI option or XML tag whose name has a secret keyword, or a phrase like "password is".
_SECRET_NAME_PATTERN = (
    rf"(?i:{_SECRET_WORDS})(?:[_-][\w.-]{{1,32}}+|[0-9A-Z]\w{{0,32}}+)?"
)
_ASSIGN_OP_PATTERN = r"""["']?\]?\h*+(?:=>|:=|[:=]=*+)(?:\s*+(?=["'])|\h*+)"""
_OPTION_OR_SENTENCE_PATTERN = rf"--[a-z-]{{0,32}}?(?:{_SECRET_WORDS})\h++(?![-=:])|[Pp]ass(?:word|phrase) (?:is|was):?\h++"
_VALUE_PREFIX_PATTERN = rf"""(?:{_SECRET_NAME_PATTERN}(?:{_ASSIGN_OP_PATTERN}|>(?=[^<\s][^<>\n]*+</|\z))|{_OPTION_OR_SENTENCE_PATTERN})["']?+"""

# A value ends at its closing quote or tag, or otherwise at whitespace. It never consumes the next assignment.
_NEXT_ASSIGNMENT_PATTERN = (
    rf"[\w.-]{{0,64}}?{_SECRET_NAME_PATTERN}{_ASSIGN_OP_PATTERN}\S"
)
_VALUE_PATTERN = "|".join(
    [
        *(
            rf"(?<={quote})(?:(?!{_SECRET_NAME_PATTERN}{_ASSIGN_OP_PATTERN}{quote}\w)[^{quote}\\\n]|\\.)++(?={quote})"
            for quote in "\"'"
        ),
        r"(?<=\w>)[^<\n]++",
        rf"""(?!{_NEXT_ASSIGNMENT_PATTERN})(?:(?!\W{_NEXT_ASSIGNMENT_PATTERN})[^\s"'])++""",
    ]
)

# A bare token is a long run of hex or Base64 characters that is not just a lowercase word.
_PADDING_PATTERN = rf"""(?<!(?i:{_SECRET_WORDS}))={{1,2}}(?![^\s"'])"""
_BARE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])(?=.[a-z/_-]*+[A-Z0-9+])[A-Za-z0-9+/_-]{{16,}}+(?:{_PADDING_PATTERN})?"

# Keyword-prefixed values, passwords in URLs and bare tokens. Group 1 captures the prefix before the candidate.
_CANDIDATE_PATTERNS = (
    f"({_VALUE_PREFIX_PATTERN})(?:{_VALUE_PATTERN})",
    r"""(://[^\s/:@]*+:)[^\s/"']+(?=@)""",
    f"(){_BARE_TOKEN_PATTERN}",
)

# Matches are at least five characters long, so this many neighbours on each side fill the context window.
_MAX_NEIGHBOUR_MATCHES = CONTEXT_CHARACTERS // 5 + 1

_FINDING_COLUMNS = ("path", "before", "candidate", "after")


@dataclass(frozen=True)
class ForestTraining:
    """Random forest training settings. Uses at most ``max_findings`` labelled findings, sampled by hash."""

    max_findings: int = 20_000
    dictionary_words: int = 400
    trees: int = 25
    depth: int = 8
    seed: int = 42


@dataclass(frozen=True)
class SecretModel:
    """The word list for the dictionary coverage feature, and one SQL expression per tree that votes 0 or 1."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``end``, ``before``, ``candidate``, ``after``.

    ``start`` and ``end`` are zero-based code point offsets, and ``end`` is exclusive. ``path_col`` names the source
    path column. Null texts have no candidates, and rows with the same id, path and text are deduplicated.
    Candidates are values of any length that follow a keyword such as "password", passwords in URLs, and long
    alphanumeric tokens. When one candidate is nested in another, only the outer one is returned.
    ``before`` and ``after`` hold the surrounding context, which may include other candidates.
    """
    context_chars = F.lit(CONTEXT_CHARACTERS)
    match_window = Window.partitionBy(*DOC_KEY_COLUMNS, "path", "pattern").orderBy(
        "number"
    )
    preceding = F.collect_list("tail").over(
        match_window.rowsBetween(-_MAX_NEIGHBOUR_MATCHES, -1)
    )
    following = F.collect_list("head").over(
        match_window.rowsBetween(1, _MAX_NEIGHBOUR_MATCHES)
    )
    end = F.sum("advance").over(match_window)
    spans_df = _find_pattern_matches(documents, path_col).withColumns(
        {
            "start": end - F.length("candidate"),
            "end": end,
            "before": F.right(F.concat_ws("", preceding, "before"), context_chars),
            "after": F.left(F.concat_ws("", "after", following), context_chars),
        }
    )
    position_window = Window.partitionBy(*DOC_KEY_COLUMNS, "path").orderBy(
        "start", "pattern"
    )
    max_prev_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_df = spans_df.withColumn(
        "reached", F.coalesce(max_prev_end, F.lit(0))
    ).filter(F.col("end") > F.col("reached"))
    return outermost_df.select(
        "doc_id", "path", "start", "end", "before", "candidate", "after"
    )


def fit_secret_model(
    findings: DataFrame, config: ForestTraining = ForestTraining()
) -> SecretModel:
    """Fit on reviewed findings with ``path``, ``before``, ``candidate``, ``after`` and the label ``is_secret``.

    Rows with a null candidate or label are dropped, and duplicate rows count once. If the sample does not contain
    both classes, no forest is trained and the model classifies every candidate as a secret.
    """
    valid_df = findings.dropna(subset=["candidate", "is_secret"])
    labelled_df = valid_df.select(
        *_FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    sample_df = materialize(
        sample_by_hash(
            labelled_df, F.xxhash64(*labelled_df.columns), config.max_findings
        )
    )
    dictionary = tuple(
        sorted(
            {
                *BASE_DICTIONARY,
                *_collect_common_words(sample_df, config.dictionary_words),
            }
        )
    )
    if sample_df.select("label").distinct().count() < 2:
        return SecretModel(dictionary, ("1",))
    features = _build_feature_columns(dictionary)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sample_df.withColumns(features))
    forest = RandomForestClassifier(
        numTrees=config.trees, maxDepth=config.depth, seed=config.seed
    ).fit(materialize(train_df.select("features", "label")))
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))
        for tree in forest.trees
    )
    return SecretModel(dictionary, tuple(trees))


def with_secret_scores(
    findings: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``secret_score``, the fraction of trees voting for a secret, and ``is_secret`` (score >= ``threshold``).

    Nulls in ``path``, ``before``, ``candidate`` and ``after`` are treated as empty strings.
    """
    features_df = findings.select(
        F.struct("*").alias("finding"),
        *alias_columns(_build_feature_columns(model.dictionary)),
    )
    votes = F.array(*map(F.expr, model.trees))
    score = F.aggregate(votes, F.lit(0), lambda total, vote: total + vote) / len(
        model.trees
    )
    scored_df = features_df.select(
        F.col("finding").withField("secret_score", score).alias("finding")
    ).select("finding.*")
    return scored_df.withColumn("is_secret", F.col("secret_score") >= threshold)


def scan_secrets(
    documents: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Return all candidates from ``find_candidates``, classified by ``with_secret_scores``."""
    return with_secret_scores(find_candidates(documents, path_col), model)


def _find_pattern_matches(documents: DataFrame, path_col: str) -> DataFrame:
    """Return each pattern's numbered matches, with ``before`` and ``after`` cut off at its adjacent matches.

    ``tail`` is the text ending with a match and ``head`` is the text starting with it. Neighbouring matches use
    these to complete their context, so no row has to carry or search the full text.
    """
    match_structs = [
        F.struct(
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"),
            F.regexp_extract_all("text", F.lit(pattern), 1).alias("lead_in"),
            F.split("text", pattern).alias("gap"),
        )
        for pattern in _CANDIDATE_PATTERNS
    ]
    match_arrays_df = (
        documents.filter(F.col("text").rlike("|".join(_CANDIDATE_PATTERNS)))
        .select(
            *alias_columns(identity()),
            F.col(path_col).alias("path"),
            F.posexplode(F.array(*match_structs)).alias("pattern", "cut"),
        )
        .select(*DOC_KEY_COLUMNS, "path", "pattern", "cut.*")
    )
    zipped_matches = F.arrays_zip(
        "match", "lead_in", "gap", F.slice("gap", 2, F.size("match")).alias("next_gap")
    )
    exploded_df = match_arrays_df.select(
        *DOC_KEY_COLUMNS,
        "path",
        "pattern",
        F.posexplode(zipped_matches).alias("number", "piece"),
    )
    prefix = F.col("piece.lead_in")
    context_chars = F.lit(CONTEXT_CHARACTERS)
    matches_df = exploded_df.filter(F.col("piece.match").isNotNull()).select(
        *DOC_KEY_COLUMNS,
        "path",
        "pattern",
        "number",
        (F.length("piece.gap") + F.length("piece.match")).alias("advance"),
        F.right(F.concat("piece.gap", prefix), context_chars).alias("before"),
        F.substr("piece.match", F.length(prefix) + 1).alias("candidate"),
        F.left("piece.next_gap", context_chars).alias("after"),
        F.right(F.concat("piece.gap", "piece.match"), context_chars).alias("tail"),
        F.left(F.concat("piece.match", "piece.next_gap"), context_chars).alias("head"),
    )
    return matches_df.distinct()


def _collect_common_words(findings: DataFrame, limit: int) -> list[str]:
    """Collect the most frequent words in the findings' context, to adapt the dictionary to the corpus's languages."""
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")),
        F.lit(r"(?<= )[a-z]{3,16}(?= )"),
        0,
    )
    word_counts_df = (
        findings.select(F.explode(words).alias("word")).groupBy("word").count()
    )
    return [
        row.word for row in word_counts_df.orderBy(F.desc("count"), "word").take(limit)
    ]


def _build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    path, before, candidate, after = (
        F.coalesce(name, F.lit("")) for name in _FINDING_COLUMNS
    )
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_ratio(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def path_contains(keywords: str) -> Column:
        return F.regexp_replace(path, "(?<=[a-z])(?=[A-Z])", " ").rlike(
            f"(?i)(?<![a-z])(?:{keywords})(?![a-z])"
        )

    in_url = before.endswith(":") & after.startswith("@")
    prefix = F.regexp_extract(
        before, rf"(?:{_VALUE_PREFIX_PATTERN}|(?i:{_SECRET_WORDS})\W*)\z", 0
    )
    features = {
        "length": length,
        "transitions": (
            F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "stutters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]+"),
        "capitals": match_ratio("[A-Z]+"),
        "blanks": match_ratio(" +"),
        "punctuation": match_ratio("[^A-Za-z0-9 ]+"),
        "kinds": sum(
            candidate.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w .,-]")
        ),
        "dictionary_coverage": match_ratio(
            "|".join(sorted(dictionary, key=len, reverse=True)), F.lower(candidate)
        ),
        "issuer_prefix": candidate.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        "refers_elsewhere": candidate.rlike(
            r"^(?:[$%]?[{<(]|[$%][A-Za-z_]+%?$|[A-Za-z_.]+[(\[])"
        ),
        "example_path": path_contains(_EXAMPLE_PATHS),
        "settings_path": path_contains(_SETTINGS_PATHS),
        "after_secret_word": in_url | (prefix != ""),
        "after_password_word": in_url | prefix.rlike(f"(?i){_PASSWORD_WORDS}"),
        "after_identifier_word": before.rlike(
            rf"(?i)(?<![a-z])(?:{_IDENTIFIER_WORDS})\W*$"
        ),
        "near_example_word": F.concat(before, candidate, after).rlike(
            f"(?i)(?<![.@])(?:{_EXAMPLE_WORDS})"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the If, Else and Predict lines of an MLlib tree's debug string to nested SQL IF expressions."""
    line = next(lines)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(lines, feature_names)
        next(lines)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
    return str(round(float(line.rpartition("Predict:")[2])))
