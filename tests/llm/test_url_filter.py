"""Tests for indexed URL rule matching against brute-force evaluation of every rule on every URL."""

import random
import re

from gustline.llm import queries
from gustline.llm.url_filter import index_rules, classify_urls
from tests.llm.corpus import LOWER_ASCII, read_corpus_table, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

RULES_DDL = "pattern string, verdict string"
PAGES_DDL = "page_id bigint, url string"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "://net/",
        "http://net",
        "http://a.net?x/",
        "http://a.net#/",
        "http://anet/",
    ),
    *(
        "HTTP://A.Example.NET/en/1",
        "http://example.net/EN/1",
        "http://example.net/en",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.net:80/en/",
        "http://u@example.net/en/",
        "http://example.net./en/",
        "http://É.net/\n",
    ),
    *(
        "http://a.com/?next=http://b.net/",
        "http://a.com/b.net/",
        "http://x.org/fr/casino-night/",
        "http://a\n.net/",
    ),
    *(
        "http://example.com/de/?a#b",
        "http://example.com/de/" + "x/" * 100_000,
        "http://" + "a." * 50_000 + "net/",
    ),
]


def split_url(url):
    match = re.search(r"://([^/?#]*)([^?#]*)(.*)", url or "", re.DOTALL)
    return (match[1].translate(LOWER_ASCII), match[2], match[3]) if match else None


def matches(pattern, url):
    if not (parts := split_url(url)):
        return False
    wildcards = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
    body = "".join(
        wildcards.get(char) or re.escape(char)
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    prefix = r"\A//([^/?#]*\.)?" if pattern.startswith("||") else "(?i)"
    return bool(
        re.search(
            prefix + body + r"\Z" * pattern.endswith("|"),
            "//" + "".join(parts),
            re.ASCII | re.DOTALL,
        )
    )


def expected_site_verdict(url):
    host, path, _ = split_url(url) or ("", "", "")
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule[: rule.index('/')]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    is_blocked = bool(
        split_url(url)
        and re.search(f"[/.-]({'|'.join(queries.BLOCKED_WORDS)})[/.-]", url)
    )
    return (
        host,
        path,
        rule,
        queries.SITE_RULES.get(rule, "block" if is_blocked else "allow"),
    )


def test_query_applies_longest_site_rule_before_blocked_words(
    spark, corpus_dir, tmp_path
):
    rows = [
        *read_corpus_table(corpus_dir, "pages", "page_id", "url"),
        *enumerate(EDGE_CASE_URLS),
    ] + 2 * [(None, EDGE_CASE_URLS[9])]
    create_df(spark, rows, PAGES_DDL).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.url_verdicts(spark, str(tmp_path)).drop("pattern")
    assert_same_rows(
        result, [(page_id, *expected_site_verdict(url)) for page_id, url in rows]
    )


def test_index_matches_brute_force_on_random_rules(spark):
    rng = random.Random(1)

    def random_text(n, *symbols):
        return "".join(rng.choices(["ad", "ads", "x1", *"bé./-?=$\\", *symbols], k=n))

    def random_pattern():
        return (
            rng.choice(["", "||"])
            + random_text(rng.randint(2, 4), "*", "^")
            + rng.choice(["", "", "|"])
        )

    urls = [f"http://{random_text(rng.randint(1, 9), 'AD')}" for _ in range(400)]
    rules = list(
        {random_pattern(): rng.choice(["allow", "block"]) for _ in range(150)}.items()
    )

    def expected_verdict(url):
        matching_rules = [
            (p.startswith("||"), len(p), verdict, p)
            for p, verdict in rules
            if matches(p, url)
        ]
        return url, *max(matching_rules, default=(0, 0, "unknown", None))[2:]

    pages = add_conflicting_columns(create_df(spark, enumerate(urls), PAGES_DDL))
    invalid_rules = [
        (None, "block"),
        ("", "block"),
        ("||", "block"),
        ("*", None),
        ("*", "maybe"),
    ]
    classified_df = classify_urls(
        pages,
        create_df(spark, rules + rules[:5] + invalid_rules, RULES_DDL),
        default="unknown",
    )
    assert_same_rows(
        classified_df.select("url", "verdict", "pattern"), map(expected_verdict, urls)
    )
    assert collect_rows(classified_df.select("address", "token").distinct()) == [
        ("extra", "extra")
    ]


def test_multi_wildcard_rules_match_backtracking_regex(spark):
    rng = random.Random(2)

    def random_pattern():
        literals = (
            "".join(rng.choices("ab./^", k=rng.randint(1, 3)))
            for _ in range(rng.randint(3, 4))
        )
        return (
            rng.choice(["", "||", "*"])
            + "*".join(literals)
            + rng.choice(["", "|", "**"])
        )

    patterns = sorted(
        {random_pattern() for _ in range(60)},
        key=lambda p: (p.startswith("||"), len(p), p),
        reverse=True,
    )
    urls = [
        "http://" + "".join(rng.choices("abB./", k=rng.randint(3, 14)))
        for _ in range(400)
    ]
    rules = create_df(spark, [(p, "block") for p in patterns], RULES_DDL)
    classified_df = classify_urls(
        create_df(spark, enumerate(urls), PAGES_DDL), rules
    ).select("url", "pattern")
    assert_same_rows(
        classified_df,
        [(url, next((p for p in patterns if matches(p, url)), None)) for url in urls],
    )


def test_multi_wildcard_rule_avoids_catastrophic_backtracking(spark):
    repetitive_url = "http://example.org" + "/a/" * 100_000
    pattern = "/a/*/a/*/a/*.gif|"
    pages = create_df(
        spark, [(1, repetitive_url), (2, f"{repetitive_url}.gif")], PAGES_DDL
    )
    classified_df = classify_urls(
        pages, create_df(spark, [(pattern, "block")], RULES_DDL)
    )
    assert_same_rows(
        classified_df.select("page_id", "pattern"), [(1, None), (2, pattern)]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    addresses = create_df(
        spark,
        [(f"//shop.example.com/{n}",) for n in range(5)] + [("//rare.org/",)],
        "address string",
    )
    rules = create_df(
        spark,
        [(p, "block") for p in ("||rare.example.com/", "rare.shop.co*", "*rare*")],
        RULES_DDL,
    )
    expected = [
        ("||rare.example.com/", "rare"),
        ("rare.shop.co*", "shop"),
        ("*rare*", ""),
    ]
    assert_same_rows(index_rules(rules, addresses).select("pattern", "token"), expected)


def test_empty_tables(spark):
    pages = create_df(spark, [(1, "http://a.net/")], PAGES_DDL)
    rules = create_df(spark, [("*", "block")], RULES_DDL)
    assert collect_rows(
        classify_urls(pages, rules.limit(0)).select("pattern", "verdict")
    ) == [(None, "allow")]
    assert classify_urls(pages.limit(0), rules).collect() == []
