"""Classify URLs using pattern rules indexed by their rarest literal token.

A URL's tokens are used to look up candidate rules, and only the candidates' regular expressions are evaluated. The
rules are a table and the lookup is a join, so the same approach scales to lists of millions of domains.

Patterns use ad blocker filter syntax and are matched against the full URL without its scheme:

    ||example.com/de/   a site rule: that host or any subdomain, then the rest matched case-sensitively
    /banner/*.gif|      any other rule matches anywhere, case-insensitively; a trailing `|` anchors to the URL's end
    ^session=           `*` is any text; `^` is the end, or one character other than a letter, a digit or `_.%-`
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

from gustline.llm.columns import unique_column_name, sanitize_text
from gustline.operators.joins import join_summary
from gustline.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE_ANCHOR = "||"

# Catch-all token added to every URL. Rules without a complete literal token are indexed under it.
_ANY_URL = ""

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN = "[A-Za-z0-9]++"


def word_patterns(words: Iterable[str]) -> list[str]:
    """Build patterns that match any of the words in a host name or path when delimited by `/`, `.` or `-`."""
    return [
        f"{prefix}{word}{suffix}"
        for word in words
        for prefix in "/.-"
        for suffix in "/.-"
    ]


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcards_to_regex(escaped: Column) -> Column:
    """Convert `*` wildcards to regex, using an atomic group for each literal between two wildcards.

    Matching the literal's first occurrence is always sufficient. Without atomic groups, catastrophic backtracking
    on one long, repetitive URL could stall a task for hours.
    """
    atomic_pattern = regexp_replace(escaped, r"\*++([^*]++)(?=\*)", "(?>.{0,}?$1)")
    return regexp_replace(atomic_pattern, r"\*+", ".*")


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its `regex` and the `tokens` that any matching URL must contain."""
    pattern = col("pattern")
    is_site = pattern.startswith(SITE_ANCHOR)
    has_end_anchor = pattern.endswith("|")
    unanchored = regexp_replace(pattern, r"\A\|\||\|\z", "")
    host, rest = (
        regexp_extract(unanchored, r"(?s)([^/?#^]*)(.*)", group) for group in (1, 2)
    )
    escaped = regexp_replace(
        concat(_lower_ascii(host), rest), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    # An anchored leading wildcard avoids retrying at every offset, which would repeat the other wildcards' work.
    leading_wildcard = when(~is_site & unanchored.contains("*"), r"\A*").otherwise("")
    body = replace(
        _wildcards_to_regex(concat(leading_wildcard, escaped)),
        lit("^"),
        lit(r"(?:[^\w.%-]|\z)"),
    )
    prefix = when(is_site, r"(?s)\A//(?:[^/?#]*\.)?").otherwise("(?si)")
    # A token next to a wildcard or an unanchored end may be only a substring of the URL's token.
    delimited = concat(
        when(is_site, "").otherwise("*"),
        unanchored,
        when(has_end_anchor, "").otherwise("*"),
    )
    return (
        rules_df.filter((unanchored != "") & col("verdict").isin(ALLOW, BLOCK))
        .select("pattern", "verdict")
        .distinct()
        .withColumn(
            "regex", concat(prefix, body, when(has_end_anchor, r"\z").otherwise(""))
        )
        .withColumn(
            "tokens",
            regexp_extract_all(delimited, lit(rf"(?<![A-Za-z0-9*]){_TOKEN}(?!\*)"), 0),
        )
    )


def _explode_tokens(addresses_df: DataFrame) -> DataFrame:
    """Explode each address into one row per distinct token."""
    tokens = transform(
        regexp_extract_all("address", lit(_TOKEN), 0), lambda token: lower(token)
    )
    return addresses_df.withColumn(
        "token", explode(array_append(array_distinct(tokens), _ANY_URL))
    )


def index_rules(rules_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Index each rule by the `token` in its pattern that occurs in the fewest `address` rows."""
    frequencies_df = _explode_tokens(addresses_df).groupBy("token").count()
    rule_tokens_df = _compile_rules(rules_df).withColumn(
        "token", explode_outer("tokens")
    )
    rule_tokens_df = rule_tokens_df.withColumn(
        "token", coalesce(lower("token"), lit(_ANY_URL))
    )
    token_counts_df = rule_tokens_df.join(frequencies_df, "token", "left")
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return token_counts_df.groupBy("pattern", "verdict", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each row's `url`, adding its `host`, `path`, highest-precedence matching `pattern` and `verdict`.

    `rules_df` has a `pattern` and a `verdict` (`allow` or `block`). Among matching rules, site rules take precedence,
    then the longer pattern, then `block`, then the lexicographically greater pattern. If none match, the pattern is
    null and the verdict is `default`. Rules with an empty or null pattern or any other verdict are ignored.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased, and the path continues to
    `?`, `#` or the end. A URL that is null or lacks `://` has an empty host and path and matches no rule.
    URLs are never truncated. All rows are returned, including duplicates, and either table may be empty.
    Existing columns are preserved unless an added column has the same name.
    """
    url = sanitize_text("url")
    host, path, rest = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    join_key = unique_column_name(pages_df, "address")
    parsed_df = pages_df.withColumns({"host": _lower_ascii(host), "path": path})
    parsed_df = parsed_df.withColumn(
        join_key, when(url.contains("://"), concat(lit("//"), "host", "path", rest))
    )

    addresses_df = materialize(
        parsed_df.select(col(join_key).alias("address")).dropna().distinct(),
        "addresses",
    )
    candidates_df = join_summary(
        _explode_tokens(addresses_df), index_rules(rules_df, addresses_df), ["token"]
    )
    precedence = struct(
        col("pattern").startswith(SITE_ANCHOR), length("pattern"), "verdict", "pattern"
    )
    verdicts_df = (
        candidates_df.filter(regexp_like("address", "regex"))
        .groupBy(col("address").alias(join_key))
        .agg(F.max(precedence).alias("rule"))
        .select(join_key, "rule.pattern", "rule.verdict")
    )
    classified_df = join_summary(
        parsed_df.drop("pattern", "verdict"), verdicts_df, [join_key], "left"
    ).drop(join_key)
    return classified_df.withColumn("verdict", coalesce("verdict", lit(default)))
