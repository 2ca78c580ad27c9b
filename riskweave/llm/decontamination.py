"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only Spark SQL.

Documents and items are converted to templates with typed placeholders in those slots, and the templates' sliding
windows are joined by hash. Windows with the same offset between a document and an item form an alignment. Its slots
are consistent if each name and unit in the item always maps to the same value and no two names share a value. Numbers
are unconstrained, since two quantities may be equal by chance. A window counts as a match if it is verbatim, or if its
alignment is consistent and has enough plain (non-slot) words to rule out coincidence.

Items that differ only in their slot values form a family, which is searched once and reported under its smallest id.
A stock phrase is a window shared by many families. To avoid pairing a document with all of those families, stock
phrases are looked up for the candidate pairs generated by rarer windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.llm.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    left_join_null_safe,
    unused_column_prefix,
    identity,
    broadcast_if_small,
    alias_columns,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)

# A token is a run of letters, a number with its separators, a unit symbol or, in a script without spaces, one letter
# with its combining marks. Punctuation is ignored. ASCII letters are tried first so they skip the range checks.
_TOKEN_PATTERN = (
    rf"(?:[a-zA-Z]++|(?=[^\x00-\x7F])[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]|\p{L}\p{M}*+"
)

# Matches the end of a sentence or caption within a line.
_SENTENCE_END_PATTERN = r"""[.?!:;]["')\]”»]*+\s|[。？！：；]"""

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money, etc. (also matched with a plural s), and their short forms.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro peso rupee degree watt volt joule calorie
""".split()
UNIT_FORMS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l mph kph percent yen % $ € £ ¥ °".split()

# Words that often start an English sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """
    after all an and as at before but by calculate compute each every find for from given he her his how if in is it
    its let of on she since so some suppose that the their then there these they this to we what when where which
    while who why with you
""".split()


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items.

    A document contains an item if it matches at least ``min_tokens`` of the item's tokens, or a ``min_coverage``
    fraction of them. A passage with changed values needs at least ``min_plain_words`` non-slot words.

    An item shorter than a window must match in full, and may have changed values if it has at least
    ``min_item_tokens`` plain words. An item shorter than ``min_item_tokens`` would match inside sentences by chance,
    so it must match a whole sentence, line or text. A window shared by more than ``stock_above`` families is a stock
    phrase; this threshold does not affect which documents are flagged.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_item_tokens: int = 5
    min_plain_words: int = 4
    stock_above: int = 8

    def tokens_needed(self) -> Column:
        """Return the number of tokens a document must match, given the ``item_tokens`` column."""
        return F.least(
            F.lit(self.min_tokens), F.ceil(self.min_coverage * F.col("item_tokens"))
        ).cast("int")


def with_templates(df: DataFrame) -> DataFrame:
    """Add ``words`` (the lowercased tokens of ``text``) and ``template`` (the same tokens with slot placeholders).

    A name is a mixed-case word that is not a common sentence opener. A null text has no tokens.
    """
    units = [*UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES), *UNIT_FORMS]

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when(word.isin(units), UNIT)
            .when((word < "a") | word.isin(NUMBER_WORDS), NUMBER)
            .when(
                (token != word)
                & (token != F.upper(token))
                & ~word.isin(SENTENCE_OPENERS),
                NAME,
            )
            .otherwise(word)
        )

    tokens_col = unused_column_prefix(df)
    return (
        df.withColumn(
            tokens_col,
            F.regexp_extract_all(
                F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
            ),
        )
        .withColumn("words", F.transform(tokens_col, lambda token: F.lower(token)))
        .withColumn("template", F.zip_with(tokens_col, "words", to_template_token))
        .drop(tokens_col)
    )


def describe_items(
    benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``item_id``, ``item_tokens``, ``reported_as`` and ``search`` for each distinct item.

    ``reported_as`` is the id that the item's matches are reported under. ``search`` is the search mode: ``anywhere``,
    ``standing alone`` or, for an item with no tokens, ``impossible``.
    """
    items = _prepare_items(benchmark, settings)
    search_mode = (
        F.when(F.col("item_tokens") == 0, "impossible")
        .when(F.col("item_tokens") < settings.min_item_tokens, "standing alone")
        .otherwise("anywhere")
    )
    with_reported_id = items.join(
        _select_family_representatives(items).select(
            "family", F.col("item_id").alias("reported_as")
        ),
        "family",
    )
    return with_reported_id.select(
        "item_id", "item_tokens", "reported_as", search_mode.alias("search")
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per document and matching item family from ``benchmark`` (item_id, text).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_tokens``, ``matched_tokens`` and ``changed_slots``,
    the number of the item's values that the document replaces. Duplicate documents and items produce one row.
    Families that match a document only through identical stock phrases are reported under the first such family.
    Document windows are not shuffled as long as the benchmark's window hashes are small enough to broadcast.
    """
    texts = documents.select(*alias_columns(identity()), "text")
    items = materialize(_prepare_items(benchmark, settings))
    is_standalone = F.col("item_tokens") < settings.min_item_tokens
    matches = _score_matches(
        _find_window_hits(
            texts, _build_item_windows(items.filter(~is_standalone), settings), settings
        ),
        settings,
    )
    standalone_items = items.filter(is_standalone & (F.col("item_tokens") > 0))
    return (
        matches
        if standalone_items.isEmpty()
        else matches.unionByName(
            _find_standalone_matches(
                texts, _select_family_representatives(standalone_items), settings
            )
        )
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add ``contaminated``, plus ``item_id``, ``matched_tokens`` and ``changed_slots`` (null for clean documents).

    The match columns describe the item with the most matched tokens, with ties broken by smallest id. Null and empty
    texts are clean, as are all documents when the benchmark is empty.
    """
    ranked_match = F.struct(
        (-F.col("matched_tokens")).alias("rank"),
        "item_id",
        "matched_tokens",
        "changed_slots",
    )
    best_matches = (
        find_benchmark_matches(documents, benchmark, settings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.min(ranked_match).alias("best"))
    )
    lookup_df = broadcast_if_small(
        best_matches.select(*DOC_KEY_COLUMNS, "best.*").drop("rank")
    )
    return left_join_null_safe(documents, lookup_df, identity()).withColumn(
        "contaminated", F.col("matched_tokens").isNotNull()
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    flag_col = unused_column_prefix(documents)
    contaminated_keys = (
        find_benchmark_matches(documents, benchmark, settings)
        .select(*DOC_KEY_COLUMNS, F.lit(True).alias(flag_col))
        .distinct()
    )
    return (
        left_join_null_safe(
            documents, broadcast_if_small(contaminated_keys), identity()
        )
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _prepare_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Deduplicate and tokenise the items, and assign each a ``family``.

    For each name or unit, ``back`` is the distance back to its first occurrence.
    """
    items = with_templates(
        benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    ).drop("text")

    def get_backreference(word: Column, position: Column) -> Column:
        return F.when(
            F.get("template", position).isin(NAME, UNIT),
            position + 1 - F.array_position("words", word),
        ).otherwise(0)

    is_standalone = F.col("item_tokens") < settings.min_item_tokens
    annotated_items = items.withColumns(
        {
            "item_tokens": F.size("words"),
            "back": F.transform("words", get_backreference),
        }
    )
    return annotated_items.withColumn(
        "family",
        F.when(is_standalone, F.xxhash64("words")).otherwise(
            F.xxhash64("template", "back")
        ),
    )


def _first_by_item_id(*columns: str) -> Column:
    """Build an aggregate that selects ``columns`` from the row with the smallest ``item_id``, nulls last."""
    return F.min(
        F.struct(
            F.coalesce("item_id", F.lit(NULL_ID_SENTINEL)).alias("order"), *columns
        )
    )


def _select_family_representatives(items: DataFrame) -> DataFrame:
    """Return the item with the smallest id in each family."""
    first_item = _first_by_item_id(
        "words", "item_id", "item_tokens", "template", "back"
    )
    return (
        items.groupBy("family")
        .agg(first_item.alias("first"))
        .select("family", "first.*")
        .drop("order")
    )


def _build_item_windows(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build each family's windows, including a variant with names as plain words to match single-case copies.

    ``expected`` holds the representative item's words, and ``plain`` the positions of a window's plain words. A
    ``blank`` key contains only placeholders. ``sharing`` is the number of families with a key, or the maximum bigint
    for a blank key.
    """
    literal_names_template = F.zip_with(
        "template",
        "words",
        lambda kind, word: F.when(kind == NAME, word).otherwise(kind),
    )
    variants = items.select(
        "family",
        "item_tokens",
        "words",
        F.posexplode(F.array("template", literal_names_template)).alias(
            "variant", "template"
        ),
    )
    lengths = list(
        range(
            min(settings.min_item_tokens, settings.window_tokens),
            settings.window_tokens + 1,
        )
    )
    keys = (
        _hash_windows(variants, lengths)
        .filter(
            F.col("length") == F.least("item_tokens", F.lit(settings.window_tokens))
        )
        .groupBy("key", "family", "at", "length")
        .agg(
            F.max("literal").alias("literal"),
            F.max(F.col("literal") | (F.col("variant") == 1)).alias("has_names"),
        )
    )

    def get_plain_position(kind: Column, offset: Column) -> Column:
        return F.when(
            ~kind.startswith("<") | (kind == NAME) & F.col("has_names"),
            F.col("at") + offset,
        )

    windows = (
        keys.join(
            keys.groupBy("key").agg(F.count_distinct("family").alias("sharing")), "key"
        )
        .join(_select_family_representatives(items), "family")
        .withColumns(
            {
                "expected": _slice_window("words"),
                "kind": _slice_window("template"),
                "back": _slice_window("back"),
            }
        )
        .withColumn("plain", F.array_compact(F.transform("kind", get_plain_position)))
        .withColumn("blank", ~F.col("literal") & (F.size("plain") == 0))
        .withColumn(
            "sharing",
            F.when(F.col("blank"), NULL_ID_SENTINEL).otherwise(F.col("sharing")),
        )
    )
    return _flag_candidate_windows(
        materialize(windows.drop("words", "template")), settings
    )


def _flag_candidate_windows(windows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add ``proposes``, flagging enough windows for candidate generation that every qualifying match includes one.

    A family's most widely shared windows are skipped as long as their combined coverage is below the match threshold.
    If stock phrases alone can produce a match, it is the same for all families with exactly those phrases, so the
    first family represents them all.
    """
    is_stock = F.col("sharing") > settings.stock_above
    if windows.filter(is_stock & ~F.col("blank")).isEmpty():
        return windows.withColumn("proposes", ~is_stock)
    stock_windows = windows.filter(is_stock).withColumn(
        "needed", settings.tokens_needed()
    )
    token_frequencies = (
        stock_windows.withColumn("token", F.explode(_covered_positions()))
        .groupBy("family", "needed", "token")
        .max("sharing")
    )
    sorted_frequencies = F.sort_array(F.collect_list("max(sharing)"), asc=False)
    limits = token_frequencies.groupBy("family", "needed").agg(
        F.try_element_at(sorted_frequencies, "needed").alias("limit")
    )

    phrase = F.struct(
        "at", F.xxhash64("key", "literal", "has_names", "kind", "back").alias("content")
    )
    family_phrases = stock_windows.groupBy("family", "item_id", "needed").agg(
        F.sort_array(F.collect_list(phrase)).alias("phrases")
    )
    relative_positions = F.transform(
        "phrases.at", lambda position: position - F.col("phrases")[0]["at"]
    )
    equivalent_families = family_phrases.groupBy(
        F.xxhash64("needed", "phrases.content", relative_positions)
    )
    representatives = (
        equivalent_families.agg(_first_by_item_id("family")["family"].alias("family"))
        .join(limits, "family")
        .select("family", "limit")
    )
    is_needed = F.coalesce(F.col("sharing") <= F.col("limit"), F.lit(False)) & ~F.col(
        "blank"
    )
    return (
        windows.join(representatives, "family", "left")
        .withColumn("proposes", ~is_stock | is_needed)
        .drop("limit")
    )


def _hash_windows(templates: DataFrame, lengths: list[int]) -> DataFrame:
    """Hash each window (``at``, ``length``) to a ``key`` for its literal words and, if it has slots, its template.

    The literal key matches verbatim copies case-insensitively. Using ``posexplode_outer`` keeps Spark from
    tokenising a second time just to filter out empty texts.
    """
    position = F.col("at")

    def hash_window(tokens_col: str, length: int) -> Column:
        return F.xxhash64(
            *(F.get(tokens_col, position + offset) for offset in range(length))
        )

    def build_key_structs(length: int) -> list[Column]:
        words_hash = F.col(f"words_{length}")
        template_hash = F.col(f"template_{length}")
        return [
            F.struct(
                F.lit(length).alias("length"),
                F.lit(is_literal).alias("literal"),
                key.alias("key"),
            )
            for is_literal, key in (
                (True, words_hash),
                (False, F.when(template_hash != words_hash, template_hash)),
            )
        ]

    hashes = {
        f"{tokens_col}_{length}": hash_window(tokens_col, length)
        for tokens_col in ("words", "template")
        for length in lengths
    }
    positions = templates.select(
        "*", F.posexplode_outer("template").alias("at", "token")
    ).withColumns(hashes)
    keyed_windows = positions.select(
        "*",
        F.inline(
            F.array(
                *(entry for length in lengths for entry in build_key_structs(length))
            )
        ),
    )
    return keyed_windows.filter(
        F.col("key").isNotNull() & (position + F.col("length") <= F.size("words"))
    ).drop(*hashes)


def _find_window_hits(
    texts: DataFrame, item_windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join item windows to document windows by key, adding the document's words (``found``) and their ``offset``.

    Windows flagged ``proposes`` are joined to every document with their key, and the remaining stock phrases are
    looked up for those candidate pairs. A placeholder-only (``blank``) key matches every position in a list of numbers
    or names and cannot count without plain words in the same alignment, so it is looked up only at the offsets of
    existing hits.
    """
    index = broadcast_if_small(item_windows, 5 * F.octet_length(F.to_json("expected")))
    is_deferred = ~F.col("proposes") & ~F.col("blank")
    lengths, has_deferred, has_blanks = index.agg(
        F.collect_set("length"), F.max(is_deferred), F.max("blank")
    ).first()
    windows = _hash_windows(
        with_templates(texts), sorted(lengths) or [settings.window_tokens]
    )
    doc_windows = windows.select(
        *DOC_KEY_COLUMNS,
        "key",
        F.col("at").alias("found_at"),
        _slice_window("words").alias("found"),
    )
    candidates = doc_windows.join(
        broadcast_if_small(index.select("key").distinct()), "key", "left_semi"
    )
    if has_deferred or has_blanks:
        candidates = materialize(candidates.distinct())

    def join_candidates(lookups: DataFrame, *key_cols: str) -> DataFrame:
        join_key = F.struct(*DOC_KEY_COLUMNS, *key_cols).alias("place")
        return (
            lookups.select("*", join_key)
            .join(
                candidates.select("*", join_key).drop(*DOC_KEY_COLUMNS, *key_cols),
                "place",
            )
            .drop("place")
        )

    hits = candidates.join(index.filter("proposes"), "key")
    if has_deferred:
        pairs = hits.select(*DOC_KEY_COLUMNS, "family").distinct()
        hits = hits.unionByName(
            join_candidates(pairs.join(index.filter(is_deferred), "family"), "key")
        )
    hits = hits.withColumn("offset", F.col("found_at") - F.col("at"))
    if has_blanks:
        blank_windows = index.filter("blank")
        offsets = (
            hits.join(blank_windows, "family", "left_semi")
            .select(*DOC_KEY_COLUMNS, "family", "offset")
            .distinct()
        )
        blank_lookups = offsets.join(blank_windows, "family").withColumn(
            "found_at", F.col("offset") + F.col("at")
        )
        hits = hits.unionByName(join_candidates(blank_lookups, "key", "found_at"))
    return hits


def _score_matches(hits: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the (document, family) pairs whose valid hits cover enough tokens."""
    pair_cols = [*DOC_KEY_COLUMNS, "item_id", "family", "item_tokens"]
    variable_ids = F.zip_with(
        _covered_positions(), "back", lambda position, distance: position - distance
    ).alias("variable")
    aligned_tokens = F.arrays_zip("kind", variable_ids, "expected", "found")
    alignments = hits.groupBy(*pair_cols, "offset").agg(
        _collect_array_union(_covered_positions()).alias("covered"),
        _collect_array_union(F.when(F.col("literal"), _covered_positions())).alias(
            "verbatim"
        ),
        _collect_array_union(
            F.filter(
                aligned_tokens, lambda token: token["kind"].isin(NUMBER, NAME, UNIT)
            )
        ).alias("slots"),
        F.size(_collect_array_union(F.col("plain"))).alias("plain_words"),
    )
    is_short_item = F.col("item_tokens") < settings.window_tokens
    required_plain_words = F.when(is_short_item, settings.min_item_tokens).otherwise(
        settings.min_plain_words
    )
    is_valid = (F.col("plain_words") >= required_plain_words) & _slots_are_consistent(
        F.col("slots")
    )
    changed_variables = F.filter(
        "slots", lambda slot: slot["expected"] != slot["found"]
    )["variable"]
    matches = alignments.groupBy(*pair_cols).agg(
        F.size(
            _collect_array_union(
                F.when(is_valid, F.col("covered")).otherwise(F.col("verbatim"))
            )
        ).alias("matched_tokens"),
        F.size(_collect_array_union(F.when(is_valid, changed_variables))).alias(
            "changed_slots"
        ),
    )
    return matches.filter(F.col("matched_tokens") >= settings.tokens_needed()).drop(
        "family"
    )


def _find_standalone_matches(
    texts: DataFrame, standalone_items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Find items whose words exactly match a whole sentence, line or text."""
    segments = F.concat(
        F.array("text"),
        F.split("text", r"\R"),
        F.split("text", rf"\R|{_SENTENCE_END_PATTERN}"),
    )
    is_too_long = F.col("text").rlike(
        rf"\A(?>(?s:.)*?(?:{_TOKEN_PATTERN})){{{settings.min_item_tokens}}}"
    )
    short_segments = with_templates(
        texts.select(*DOC_KEY_COLUMNS, F.explode_outer(segments).alias("text")).filter(
            ~is_too_long
        )
    )
    keyed_segments = short_segments.select(
        *DOC_KEY_COLUMNS, F.xxhash64("words").alias("family")
    )
    matches = (
        keyed_segments.join(
            broadcast_if_small(
                standalone_items.select("family", "item_id", "item_tokens")
            ),
            "family",
        )
        .distinct()
        .drop("family")
    )
    return matches.withColumns(
        {"matched_tokens": F.col("item_tokens"), "changed_slots": F.lit(0)}
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("at") + 1, F.col("length"))


def _covered_positions() -> Column:
    return F.sequence("at", F.col("at") + F.col("length") - 1)


def _collect_array_union(values: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(values)))


def _slots_are_consistent(slots: Column) -> Column:
    """Check that each name and unit (ignoring unit plurals) maps to one value, and no two names share a value."""

    def to_binding(slot: Column) -> Column:
        singular = F.regexp_replace(
            F.replace(slot["found"], F.lit("feet"), F.lit("foot")), "e?s?$", ""
        )
        value = F.when(slot["kind"] == UNIT, singular).otherwise(slot["found"])
        return F.struct(
            slot["kind"].alias("kind"),
            slot["variable"].alias("variable"),
            value.alias("value"),
        )

    bindings = F.array_distinct(F.transform(slots, to_binding))
    name_bindings = F.filter(bindings, lambda binding: binding["kind"] == NAME)
    is_single_valued = F.size(bindings) == F.size(
        F.array_distinct(bindings["variable"])
    )
    return is_single_valued & (
        F.size(name_bindings) == F.size(F.array_distinct(name_bindings["value"]))
    )
