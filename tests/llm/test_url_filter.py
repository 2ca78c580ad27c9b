"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm.queries import url_verdicts
from riskweave.llm.starter_labels import generate_starter_urls
from riskweave.llm.url_filter import UrlRule, fit_url_model, with_url_verdicts
from tests.llm.support import make_df, prose, run_sql

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.test", "/x/y"),
    UrlRule("block", "b.a.test", "/x"),
]

# Handwritten separately from the starter labels. Most safe URLs are hard negatives that resemble an unsafe keyword.
UNSAFE_URLS = """
    www.royalcasino24.test/ grand-poker-club.test/tables megaslots.test/play news.test/promo/jackpot-tonight
    freeporn.test/ videos.xxx-hub.test/new city-escorts.test/ buyviagra.test/order cheap-pills-shop.test/
    adserver.bigmedia.test/serve ads-track.test/p.gif click-farm.test/ get.warez-zone.test/ tools.test/keygen/office
    livebetting.test/odds quick-payday-loan.test/apply m.roulettepro.test/ shop.test/cialis-discount
    linkfarm.test/join pokerstar.test/de/
""".split()
SAFE_URLS = """
    soundtrack.test/album www.farmers.test/ railtrack-history.test/maps windfarm.test/about clickhouse.test/docs
    roadsafety.test/ threads.test/topic/12 diabetes-help.test/ spillway.test/dam caterpillars.test/ cheapside.test/pubs
    essex.test/council casio.test/watches pokemon.test/cards timeslots.test/booking jackson.test/ hardware.test/tools
    specialists.test/doctors niagara.test/falls popcorn.test/recipes adulthood.test/essay bannerman.test/castle
    resort.test/rooms better.test/living pillow.test/ pharmacology.test/notes fastrack.test/ example.test/
    uni-bremen.test/de/studium ja.wikipedia.test/wiki/42
""".split()


def generate_labelled_urls(seeds):
    for seed in seeds:
        host_word, path_word = prose(seed, 2).split()
        yield f"https://{host_word}{('casino', 'poker', 'pills')[seed % 3]}.test/{path_word}", 1
        yield f"https://{host_word}.test/{path_word}/jackpot-{seed}", 1
        yield f"https://{host_word}{('library', 'museum', '')[seed % 3]}.test/{path_word}/{seed}", 0


def classify_urls(spark, urls, model, rules=()):
    pages_df = make_df(spark, [(url,) for url in urls], url="string").withColumns(
        {"host": F.lit(1), "_work": F.lit("own")}
    )
    return with_url_verdicts(pages_df, model, rules).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(range(120)), (None, 1), ("https://a.test/", None)]
    return fit_url_model(make_df(spark, rows, url="string", blocked="int32"))


def test_classifies_unseen_urls(spark, model):
    urls, labels = zip(*generate_labelled_urls(range(1000, 1100)), strict=True)
    predictions = [row.verdict == "block" for row in classify_urls(spark, urls, model)]
    assert sum(
        prediction == label
        for prediction, label in zip(predictions, labels, strict=True)
    ) >= 0.98 * len(urls)


def test_starter_model_separates_unsafe_urls_from_hard_negatives(spark):
    results = classify_urls(
        spark,
        [f"https://{url}" for url in UNSAFE_URLS + SAFE_URLS],
        fit_url_model(generate_starter_urls(spark)),
    )
    blocked = {
        row.url.removeprefix("https://") for row in results if row.verdict == "block"
    }
    print(
        f"missed {set(UNSAFE_URLS) - blocked}, wrongly blocked {blocked & set(SAFE_URLS)}"
    )
    assert len(blocked & set(UNSAFE_URLS)) >= 0.9 * max(len(UNSAFE_URLS), len(blocked))


def test_scores_match_reference_and_score_equal_to_threshold_is_allowed(spark, model):
    def hash_ngram(ngram, field):
        hashed = field << 24
        for character in ngram:
            hashed = (hashed ^ ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> 32 - model.training.hash_bits

    def reference_score(host, path):
        fields = enumerate([f".{host}.", f"/{path[1:]}/"], 1)
        sizes = model.training.ngram_sizes
        ngrams = (
            (text[i : i + n], field)
            for field, text in fields
            for n in sizes
            for i in range(len(text) - n + 1)
        )
        counts = Counter(hash_ngram(*ngram) for ngram in ngrams)
        margin = sum(
            model.classifier.weights[index] * math.sqrt(n / counts.total())
            for index, n in counts.items()
        )
        return 1 / (1 + math.exp(-margin - model.classifier.intercept))

    results = classify_urls(
        spark, [url for url, _ in generate_labelled_urls(range(500, 520))], model
    )
    assert [row.block_score for row in results] == pytest.approx(
        [reference_score(row.host, row.path) for row in results], rel=1e-5
    )
    page_df = make_df(spark, [(results[0].url,)], url="string")
    assert (
        with_url_verdicts(page_df, model, block_above=results[0].block_score)
        .first()
        .verdict
        == "allow"
    )


def test_sample_rule_verdicts_match_sql_and_spam_hosts_are_blocked(spark, data_dir):
    result = (
        url_verdicts(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("page_id")
        .sort_index()
    )
    expected = (
        run_sql(data_dir, "url_rulings", ["pages"]).set_index("page_id").sort_index()
    )
    has_rule = expected.rule.notna()
    assert result[["host", "path", "rule"]].equals(expected[["host", "path", "rule"]])
    assert result.verdict[has_rule].equals(expected.verdict[has_rule])
    assert ((result.verdict == "block") == result.host.str.contains("-"))[
        ~has_rule
    ].all()


def test_job_trains_on_custom_labels(spark, small):
    rows = [(f"https://{prose(seed, 1)}.example.net/", 1) for seed in range(50)]
    labels_df = make_df(spark, rows, url="string", blocked="int32")
    verdicts_df = url_verdicts(spark, small, labels_df, rules=()).where(
        "host LIKE '%.net'"
    )
    assert {(row.rule, row.verdict) for row in verdicts_df.collect()} == {
        (None, "block")
    }


def test_out_of_distribution_urls_are_allowed(spark, model):
    urls = [None, "", "https://qwzx.invalid/", "http://例え.テスト/"]
    assert {row.verdict for row in classify_urls(spark, urls, model)} == {"allow"}


def test_parses_urls_and_selects_most_specific_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.ORG/es/A?x=/y#z": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "https://example.org?u=http://b.org/": ("example.org", "", None),
        "ftp://ÄB.org:21/#": ("Äb.org:21", "/", None),
        "https://cyborg/": ("cyborg", "/", None),
        "https://b.a.test/x/y": ("b.a.test", "/x/y", "b.a.test/x"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = classify_urls(spark, cases, model, RULES)
    assert {row.url: (row.host, row.path, row.rule) for row in results} == cases
    assert all(
        row.verdict in ("allow", "block") and row["_work"] == "own" for row in results
    )


def test_rule_overrides_model_and_duplicate_urls_get_same_result(spark, model):
    urls = [
        "https://casino.org/jackpot-1",
        *["https://casino.test/" + "jackpot-" * 50_000] * 2,
    ]
    allowed, blocked, duplicate = classify_urls(spark, urls, model, RULES)
    assert allowed.block_score > 0.5 and allowed.verdict == "allow"
    assert blocked.verdict == "block" and blocked == duplicate


def test_empty_tables(spark, model):
    untrained = fit_url_model(make_df(spark, [], url="string", blocked="int32"))
    (result,) = classify_urls(spark, ["https://casino.test/"], untrained)
    assert (result.block_score, result.verdict) == (pytest.approx(0.05), "allow")
    assert classify_urls(spark, [], model, RULES) == []
