"""The token index finds the same rules as brute-force matching of every rule and URL. All URLs are synthetic."""

import random
import re

from tellerwatch.llm import queries, url_filter
from tests.llm.corpus import (
    create_df,
    run_reference_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, rows_of

RULE_SCHEMA = "name string, pattern string, verdict string, priority long"


def matches_pattern(pattern, target):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in body)
    return re.search(
        {"": "", "|": r"\A", "||": r"\A([^/]*\.)?"}[start_anchor]
        + regex
        + r"\Z" * len(end_anchor),
        target,
    )


def test_random_rules_match_brute_force(spark, either_join):
    rng = random.Random(1)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(2, max_parts)))

    targets = [
        random_string(["a", "b", "ab", ".", "-"], 5)
        + "/"
        + random_string(["a", "B", "/", "+", "é"], 5)
        for _ in range(300)
    ]
    bodies = (
        random_string(["a", "b", "ab", "B", ".", "/", "+", "*", "^", "é"], 6)
        for _ in range(200)
    )
    patterns = [
        rng.choice(["", "|", "||"]) + body + rng.choice(["", "|"]) for body in bodies
    ]
    rules = [
        (
            pattern,
            pattern,
            "block",
            -sum(bool(matches_pattern(pattern, url)) for url in targets),
        )
        for pattern in patterns
    ]
    urls_df = create_df(
        spark, "url string", [(f"http://{target}",) for target in targets]
    )
    classified_df = url_filter.classify_urls(
        urls_df, create_df(spark, RULE_SCHEMA, rules)
    ).selectExpr("host || path", "rule")
    best_matches = [
        max(
            (
                (priority, name)
                for name, _, _, priority in rules
                if matches_pattern(name, url)
            ),
            default=(0, None),
        )
        for url in targets
    ]
    assert len(set(best_matches)) > 30
    assert_same_rows(
        classified_df,
        [
            (target, name)
            for target, (_, name) in zip(targets, best_matches, strict=True)
        ],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    targets_df = create_df(
        spark,
        "target string",
        [("a.test/en/1",), ("b.test/en/2",), ("a.test/x/",), ("a.test/",)],
    )
    rules_df = url_filter.create_rules_df(
        spark, [(p, p, "block", 0) for p in ("||a.test/en/", "||a.test/rare", "*rare*")]
    )
    index_df = url_filter.build_rule_index(rules_df, targets_df).select(
        "pattern", "token"
    )
    assert_same_rows(
        index_df, [("||a.test/en/", "en"), ("||a.test/rare", "a"), ("*rare*", "")]
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    long_path = "/es/" + "x/" * 200_000
    cases = {
        None: ("", "", None, "allow", None),
        "example.org/es/": ("", "", None, "allow", None),
        "HTTP://WWW.Éxample.ORG/Es/?a=/b#c": (
            "www.Éxample.org",
            "/Es/",
            "org/",
            "allow",
            None,
        ),
        "http://example.org": ("example.org", "", None, "allow", None),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
            None,
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow", None),
        "http://a.net/b.com/de/?u=http://c.org/": (
            "a.net",
            "/b.com/de/",
            None,
            "allow",
            None,
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow", None),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow", None),
        "http://free-bets.net#alphabets": ("free-bets.net", "", None, "block", "bets"),
        "http://alphabets.net/": ("alphabets.net", "/", None, "allow", None),
        f"x://m.example.org{long_path}": (
            "m.example.org",
            long_path,
            "example.org/es/",
            "block",
            None,
        ),
    }
    data_dir = write_corpus(tmp_path, pages=[(None, url, None) for url in cases] * 2)
    expected = [(None, *fields) for fields in cases.values()] * 2
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
    assert_same_rows(run_reference_sql(queries.url_verdicts, data_dir), expected)


def test_handles_ties_incomplete_rules_and_conflicting_columns(spark):
    tied_rules = [
        ("yes", "||a.test/", "allow", 0),
        ("no", "/page|", "block", None),
        ("no", "/page|", "block", None),
    ]
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [*tied_rules, ("void", None, "allow", 9), ("mute", "*", None, 9)],
    )
    urls_df = add_conflicting_columns(
        create_df(spark, "url string", [("http://a.test/page",)]),
        "rule",
        "_target",
        "token",
    )
    (row,) = url_filter.classify_urls(
        urls_df, add_conflicting_columns(rules_df, "token", "count")
    ).collect()
    assert (row.rule, row.verdict, row.token, row["_target"]) == (
        "no",
        "block",
        "extra",
        "extra",
    )


def test_handles_empty_rules_and_empty_input(spark):
    urls_df = create_df(spark, "url string", [("http://a.test/",)])
    rules_df = url_filter.create_rules_df(spark, [])
    assert rows_of(url_filter.classify_urls(urls_df, rules_df, "block")) == [
        ("http://a.test/", "a.test", "/", None, "block")
    ]
    assert rows_of(url_filter.classify_urls(urls_df.limit(0), rules_df)) == []


def test_classifies_sample_pages_without_python_udfs_or_reading_html(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian|html",
        get_query_plan(classified_df),
    )
    assert_same_rows(classified_df, run_reference_sql(queries.url_verdicts, sample_dir))
