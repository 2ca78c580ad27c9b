"""Synthetic training data to bootstrap the URL filter and secret scan before manually reviewed labels are available.

Every URL and credential is generated deterministically from the lists below and a row id. Labels from the target
corpus are preferable: append them to these tables, or use them instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.llm.secret_scan import CONTEXT_CHARACTERS

N_STARTER_URLS = 18_000
N_STARTER_FINDINGS = 8000

# Keywords for sites to block: gambling, adult, pharmacy spam, advertising, link farms, piracy and predatory lending.
BLOCKED_KEYWORDS = """
    casino poker roulette blackjack jackpot betting free-bets sportsbook slots free-spins porn xxx escort escorts
    adult-x adult-videos sex-cams viagra cialis cheap-pills diet-pills adserver ads-track ad-tracker banner-ads popunder
    click-farm link-farm spam-farm buy-followers warez keygen payday-loan
""".split()

# Benign keywords, followed by hard negatives: benign words that contain part of a blocked keyword.
BENIGN_KEYWORDS = """
    news wiki docs library museum school science recipes garden travel weather history music forum health city open
    shop club online best top live world daily media hub zone
""".split()
HARD_NEGATIVE_KEYWORDS = """
    farm farming farmhouse track racetrack tracking click clicker banner cheap cheapest diet adult education videos
    downloads crossroads heads server observer link links spam-filter pillar spills hills alphabet setting letting
    sports book free spinach black jack potato poke broker joker route casual cascade dino pilots lots report sort
    middlesex cameras thorn born software warehouse keynote oxygen socialist specialist diagram payroll loan buy follow
    time-slots
""".split()

SUBDOMAINS = ["", "", "www.", "www.", "m.", "blog.", "en.", "shop."]
DOMAINS = [
    "com",
    "org",
    "net",
    "info",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
    "example.com",
    "example.org",
    "example.net",
]
URL_PATH_PREFIXES = [
    "",
    "",
    "/en",
    "/de",
    "/fr",
    "/es",
    "/page",
    "/2024/05",
    "/category",
    "/articles",
]

# Context templates for passwords and API keys. The braces mark where the value goes.
PASSWORD_TEMPLATES = (
    "password={}",
    "passwd: {}",
    'password = "{}"',
    '"password": "{}",',
    "'pwd' => '{}'",
    "DB_PASSWORD={}",
    "mysql://root:{}@db/main",
    "--password {}",
    "the password is {}",
)
KEY_TEMPLATES = (
    'token = "{}"',
    "api_key: {}",
    "SECRET_KEY='{}'",
    '"client_secret": "{}"',
    "Authorization: Bearer {}",
)

# SQL expressions that generate candidate values. ``letters``, ``digits``, ``hex`` and ``word`` are random strings,
# ``sign`` is a symbol, and ``n`` is an integer from 0 to 23.
PROVIDER_KEY_EXPRS = (
    "'AKIA' || upper(left(letters, 16))",
    "'ASIA' || upper(left(letters, 16))",
    "'ghp_' || left(letters, 36)",
    "'xoxb-' || left(digits, 11) || '-' || left(letters, 24)",
    "'sk_live_' || left(letters, 24)",
)
RANDOM_KEY_EXPRS = (
    "left(hex, 20 + n)",
    "upper(left(hex, 20 + n))",
    "left(letters, 16 + n)",
    "base64(unhex(left(hex, 40)))",
)
PASSWORD_EXPRS = (
    "left(hex, 8 + n)",
    "upper(left(hex, 8 + n)) || repeat(sign, n % 3)",
    "left(letters, 8 + n)",
    "left(letters, 2 + n % 8) || sign || right(letters, 2 + n % 5)",
    "left(word, 4 + n % 5) || left(digits, 1 + n % 4)",
    "initcap(left(word, 3 + n % 7)) || left(digits, 1 + n % 4) || sign",
    "translate(initcap(left(word, 7 + n % 6)), 'aeio', '4310') || left(digits, 1)",
    "concat_ws(' ', left(word, 2 + n % 4), right(word, 3), initcap(substr(word, 9, 4)), left(digits, 4)) || sign",
)
PLACEHOLDER_EXPRS = (
    "elt(1 + n % 6, 'changeme', 'password', '********', '<redacted>', 'YOUR_TOKEN_HERE', 'insert-api-key')",
    "elt(1 + n % 8, 'None', 'null', 'true', 'required', 'string', '{', '...', '0')",
    "elt(1 + n % 4, 'os.environ[', 'getenv(', 'read_secret()', 'self.password')",
    "repeat(elt(1 + n % 3, 'x', 'X', '*'), 3 + n)",
    "concat('$', if(n < 12, '{', ''), upper(left(word, 4)), '_', upper(right(word, 5)), if(n < 12, '}', ''))",
    "'{{' || left(word, 4 + n % 9) || '}}'",
    "left(word, 2 + n % 9) || elt(1 + n % 4, '', '', ',', '.')",
    "concat_ws(' ', initcap(left(word, 5)), right(word, 2 + n % 4), substr(word, 9, 3 + n % 6))",
)
IDENTIFIER_EXPRS = (
    "left(digits, 16 + n % 4)",
    "upper(left(word, 16 + n))",
    "initcap(left(word, 16 + n % 8))",
    "left(word, 8) || initcap(substr(word, 9, 8 + n))",
    "left(word, 7) || '/' || substr(word, 8, 8) || '/' || left(digits, 4)",
    "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))",
    "elt(1 + n % 2, 'AbstractConnectionFactory', 'DefaultRequestHandler2')",
)

SOURCE_PATHS = [
    "web",
    "forum",
    "news",
    "books",
    "config/prod.yaml",
    ".env",
    "src/client.py",
]
TEST_PATH = "tests/fixtures.py"


def generate_starter_urls(spark: SparkSession) -> DataFrame:
    """Generate labelled URLs (``url``, ``blocked``). One in three has a blocked keyword in its host or path."""

    def random_benign_word(salt: Column) -> Column:
        """Pick a benign word. Near misses teach the model not to block on a keyword's prefix or suffix alone."""
        blocked_keyword = F.replace(_random_choice(BLOCKED_KEYWORDS, salt), F.lit("-"))
        affix_length = F.ceil(0.62 * F.length(blocked_keyword)).cast("int")
        filler = F.left(_random_letters(salt), 2 + _random_int(9, salt))
        near_misses = [
            F.concat(F.left(blocked_keyword, affix_length), filler),
            F.concat(filler, F.right(blocked_keyword, affix_length)),
        ]
        candidates = [
            _random_choice(BENIGN_KEYWORDS, salt),
            _random_choice(HARD_NEGATIVE_KEYWORDS, salt),
            filler,
            *near_misses,
        ]
        return _random_choice(candidates, F.concat(F.lit("kind of "), salt))

    benign_words = F.transform(
        F.lit(["name", "other", "site", "page"]), random_benign_word
    )
    base_df = spark.range(N_STARTER_URLS, numPartitions=1).withColumn(
        "harmless", benign_words
    )
    benign_keyword, extra_word, site, page = (F.col("harmless")[i] for i in range(4))
    is_blocked = F.col("id") % 3 == 0
    separator = _random_choice(["", "-"], "joint")
    keyword = F.replace(
        F.when(is_blocked, _random_choice(BLOCKED_KEYWORDS, "name")).otherwise(
            benign_keyword
        ),
        F.lit("-"),
        separator,
    )
    slug = _random_choice(
        [
            keyword,
            F.concat(keyword, separator, extra_word),
            F.concat(extra_word, separator, keyword),
        ],
        "name's form",
    )
    slug_in_host = _random_int(4, "place") > 0
    page_id = _random_int(10_000, "number").cast("string")
    url = F.concat(
        F.lit("https://"),
        _random_choice(SUBDOMAINS, "subdomain"),
        F.when(slug_in_host, slug).otherwise(site),
        F.lit("."),
        _random_choice(DOMAINS, "domain"),
        _random_choice(URL_PATH_PREFIXES, "folder"),
        F.lit("/"),
        F.when(slug_in_host, _random_choice(["", page_id, page], "leaf")).otherwise(
            slug
        ),
        _random_choice(["", "", "/", ".html"], "ending"),
    )
    return base_df.select(url.alias("url"), is_blocked.cast("int").alias("blocked"))


def generate_starter_findings(spark: SparkSession) -> DataFrame:
    """Generate labelled findings for ``fit_secret_model``. In test files, only provider-format keys count as secrets."""
    is_non_test_path = F.col("path") != TEST_PATH
    finding_specs = [
        (
            ("{}", "{}", "aws_access_key_id = {}", *KEY_TEMPLATES),
            PROVIDER_KEY_EXPRS,
            True,
        ),
        (KEY_TEMPLATES, RANDOM_KEY_EXPRS, is_non_test_path),
        *[(PASSWORD_TEMPLATES, PASSWORD_EXPRS, is_non_test_path)] * 3,
        *[((*PASSWORD_TEMPLATES, *KEY_TEMPLATES), PLACEHOLDER_EXPRS, False)] * 2,
        (("{}", "({})", "{}!!", "new {}"), IDENTIFIER_EXPRS, False),
        (
            ("commit {}", "sha256: {}", "order id {}", "for example, key={}"),
            RANDOM_KEY_EXPRS,
            False,
        ),
    ]
    finding_structs = [
        F.struct(
            F.split(_random_choice(templates, "form"), r"\{\}").alias("around"),
            _random_choice(list(map(F.expr, value_exprs)), "value").alias("candidate"),
            F.lit(is_secret).alias("is_secret"),
        )
        for templates, value_exprs, is_secret in finding_specs
    ]
    base_df = spark.range(N_STARTER_FINDINGS, numPartitions=1).withColumns(
        {
            "hex": _random_hex("hex"),
            "letters": F.regexp_replace(
                F.base64(F.unhex(_random_hex("letters"))), "[^A-Za-z0-9]", ""
            ),
            "digits": F.regexp_replace(_random_hex("digits"), "[a-f]", ""),
            "word": _random_letters("word"),
            "prose": F.translate(_random_letters("prose"), "aeo", "  e"),
            "sign": _random_choice("!#$%&*+?@", "sign"),
            "n": _random_int(24, "n"),
            "path": _random_choice([*SOURCE_PATHS, TEST_PATH], "path"),
        }
    )
    findings = materialize(base_df).select(
        "path", "prose", F.inline(F.array(_random_choice(finding_structs, "kind")))
    )
    context_length = F.lit(CONTEXT_CHARACTERS)
    template_parts = F.col("around")
    before = F.concat_ws(" ", "prose", template_parts[0])
    after = F.concat_ws(" ", template_parts[1], "prose")
    return findings.select(
        "path",
        F.right(before, context_length).alias("before"),
        "candidate",
        F.left(after, context_length).alias("after"),
        "is_secret",
    )


def _random_int(upper_bound: int, salt: str | Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), upper_bound).cast("int")


def _random_choice(choices: Sequence[str | Column], salt: str | Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), _random_int(len(choices), salt))


def _random_hex(salt: str | Column) -> Column:
    return F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 512)


def _random_letters(salt: str | Column) -> Column:
    """Generate a pseudorandom string from the 16 most common English letters."""
    return F.translate(_random_hex(salt), "0123456789abcdef", "etaoinshrdlcumwf")
