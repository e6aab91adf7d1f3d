"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs."""

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.rows import annotate_from, column, let, text_or_empty
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize_and_clean_up, materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharma spam, adult, advertising and link-farm sites.
SPAM_WORDS = (
    "ads adserver adult bets betting casino pills poker porn spam viagra".split()
)

# A frequent basket with more items than this yields over a billion frequent itemsets.
MAX_BASKET_ITEMS = 30

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased."""
    return _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def extract_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, prefixed by URL component, e.g. ``host:casino``."""

    def tokenize_component(component: str, group: int) -> Column:
        text = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, group))
        tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def assign_weak_labels(
    pages: DataFrame, listed_rules: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Return each page's ``url`` with a heuristic ``unwanted`` label, for unreviewed crawls.

    A URL is unwanted if its best match in ``listed_rules`` blocks it, or if one of its host tokens
    is in ``SPAM_WORDS``.
    """
    urls = pages.select(text_or_empty(url_column).alias("key"))
    best_matches = (
        _match_listed_rules(urls.distinct(), listed_rules)
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    is_spam = F.arrays_overlap(
        extract_tokens(F.col("key")), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )
    is_unwanted = is_spam | F.col("listed.verdict").eqNullSafe(BLOCK)
    return (
        join_dimension(urls, best_matches, ["key"])
        .select("key", is_unwanted)
        .toDF("url", "unwanted")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_count: int = 5,
    url_column: str = "url",
    label_column: str = "unwanted",
) -> DataFrame:
    """Mine sets of URL ``tokens`` that predict the label, with ``support`` and ``confidence``.

    FP-growth finds itemsets that occur in at least a ``min_support`` fraction of unwanted URLs, and
    in at least ``min_count`` of them. Each is then counted over all labelled URLs: ``support`` is
    the number of matching unwanted URLs, and ``confidence`` is their share of all matching URLs.
    Rules below ``min_confidence`` are dropped, as are strict supersets of another rule.

    Tokens that occur in exactly the same unwanted URLs are merged into one item. Separating them
    would only add false positives: requiring ``bets`` alongside ``free`` avoids blocking free
    textbooks. Merging also collapses a long tracking template into one item. Baskets are never
    truncated, so if a frequent one still exceeds ``MAX_BASKET_ITEMS``, a ``ValueError`` asks for a
    higher ``min_support``. Tokens are ordered rarest first.

    Rows with a null label are ignored, null URLs have no tokens, and duplicate rows are counted
    individually. The result is empty if no URL is unwanted. Other columns are not read.
    """

    def build_rules() -> DataFrame:
        examples = materialize(
            labelled_urls.select(
                extract_tokens(text_or_empty(url_column)).alias("has"),
                column(label_column).cast("boolean").alias("unwanted"),
            )
            .filter("unwanted IS NOT NULL")
            .withColumn("example", F.monotonically_increasing_id())
        )
        min_support_count = max(
            min_count, math.ceil(min_support * examples.filter("unwanted").count())
        )
        itemsets = materialize(_find_frequent_itemsets(examples, min_support_count))
        confident_rules = materialize(
            _match_token_rules(examples, itemsets)
            .groupBy("tokens")
            .agg(F.count_if("unwanted").alias("support"), F.count("*").alias("covered"))
            .select(
                "tokens", "support", F.expr("support / covered").alias("confidence")
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        supersets = _match_token_rules(
            confident_rules.select(F.col("tokens").alias("has")), confident_rules
        )
        redundant_rules = supersets.filter("size(has) > size(tokens)").select(
            F.col("has").alias("tokens")
        )
        return confident_rules.join(redundant_rules, "tokens", "left_anti")

    return materialize_and_clean_up(labelled_urls.sparkSession, build_rules)


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns to every row.

    Each row of ``listed_rules`` has a ``host``, a ``path`` and a ``verdict`` (allow or block). It
    matches URLs on that host or any subdomain by path prefix. The longest match takes precedence
    and is reported in ``rule``, e.g. ``example.net/en/``; ties resolve to block. A URL matching no
    listed rule is blocked if it contains all tokens of a rule from :func:`mine_rules`, and allowed
    otherwise. ``mined_rule`` holds the tokens of the highest-confidence matching mined rule.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. URLs are never
    truncated, and each distinct URL is classified once. Empty input produces empty output. The new
    columns overwrite any of the same name.
    """
    url = text_or_empty(url_column)
    urls = pages.select(url.alias("key")).distinct()
    null_col = F.lit(None)
    mined_matches = _match_token_rules(
        urls.withColumn("has", extract_tokens(F.col("key"))), mined_rules
    ).select(
        "key",
        null_col.alias("listed"),
        F.struct("confidence", "support", "tokens").alias("mined"),
    )
    best_matches = (
        _match_listed_rules(urls, listed_rules)
        .withColumn("mined", null_col)
        .unionByName(mined_matches)
        .groupBy("key")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        mined_verdict = F.when(match["mined"].isNotNull(), BLOCK).otherwise(ALLOW)
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": match["listed"]["rule"],
            "mined_rule": match["mined"]["tokens"],
            "verdict": F.coalesce(match["listed"]["verdict"], mined_verdict),
        }

    return annotate_from(pages, url, best_matches, build_output_columns)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the listed rules matching each URL by joining on its host and parent domains."""
    rules = listed_rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = let(
        extract_host(F.col("key")),
        lambda host: F.array(
            *(F.substring_index(host, ".", -n) for n in range(1, max_depth + 1))
        ),
    )
    rule = F.concat("domain", "prefix")
    match = F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    return (
        urls.select("key", F.explode(F.array_distinct(domains)).alias("domain"))
        .join(rules, "domain")
        .filter(extract_path(F.col("key")).startswith(F.col("prefix")))
        .select("key", match.alias("listed"))
    )


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``has`` array.

    The inverted index uses each rule's first (rarest) token as the join key, so rows are compared
    only with rules they are likely to match.
    """
    inverted_index = rules.withColumn("token", F.col("tokens")[0])
    return (
        df.withColumn("token", F.explode("has"))
        .join(inverted_index, "token")
        .filter(F.forall("tokens", lambda token: F.array_contains("has", token)))
        .drop("token")
    )


def _find_frequent_itemsets(examples: DataFrame, min_support_count: int) -> DataFrame:
    """Return the ``tokens`` of itemsets in at least ``min_support_count`` unwanted examples."""
    occurrences = examples.select(
        "example", "unwanted", F.explode("has").alias("token")
    )
    fingerprint_sql = "bit_xor(xxhash64(example)) FILTER (WHERE unwanted) AS holders"
    # Encode an item as its tokens, each prefixed with its example count so the rarest sorts first.
    item_sql = "array_join(sort_array(collect_list(format_string('%019d=%s', covered, token))), ' ')"
    items = (
        occurrences.groupBy("token")
        .agg(
            *map(
                F.expr,
                [
                    "count_if(unwanted) AS support",
                    "count(*) AS covered",
                    fingerprint_sql,
                ],
            )
        )
        .filter(F.col("support") >= min_support_count)
        .groupBy("support", "holders")
        .agg(F.min("token").alias("token"), F.expr(item_sql).alias("item"))
    )
    baskets = materialize(
        join_dimension(occurrences.filter("unwanted"), items, ["token"], "inner")
        .groupBy("example")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    max_size_expr = F.max(F.when(F.col("count") >= min_support_count, F.size("items")))
    n_baskets, max_basket_size = (
        baskets.groupBy("items").count().agg(F.sum("count"), max_size_expr).first()
    )
    if (max_basket_size or 0) > MAX_BASKET_ITEMS:
        raise ValueError(
            f"{max_basket_size} separate items often occur together; raise min_support."
        )
    itemsets = (
        FPGrowth(minSupport=min(1.0, (min_support_count - 0.5) / (n_baskets or 1)))
        .fit(baskets)
        .freqItemsets
    )
    sorted_tokens_sql = "sort_array(split(array_join(items, ' '), ' '))"
    return itemsets.selectExpr(
        f"transform({sorted_tokens_sql}, t -> substring_index(t, '=', -1)) AS tokens"
    )
