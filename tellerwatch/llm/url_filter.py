"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to candidate rules on
token and only those regexes are evaluated, which avoids a cross join of rules and URLs.

Patterns are matched against a URL's host followed by its path. Hosts are lower-cased, paths are not.

    ||   at the start: the start of the host or of one of its labels
    |    at the start or end: the start or end of the whole string
    *    any characters
    ^    any character other than an ASCII letter or digit, or the start or end
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm.columns import (
    extract_struct_fields,
    unique_column_name,
    url_host,
    url_path,
)
from tellerwatch.operators.skew import broadcast_if_small, aggregate_for_skew_join

# Keywords that indicate gambling, pharma spam and adult sites when they appear as a whole word in a URL.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Added to every URL's tokens as the join key for rules without a complete literal token.
_WILDCARD_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (name, pattern, verdict, priority) tuples."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rules_array.cast(
        "array<struct<name: string, pattern: string, verdict: string, priority: long>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def site_rule(verdict: str, host: str, path: str = "/") -> tuple[str, str, str, int]:
    """Build a rule for a `path` prefix on a host and its subdomains. Longer site rules have higher priority."""
    return host + path, f"||{host}{path}", verdict, len(host + path)


def word_rule(verdict: str, word: str) -> tuple[str, str, str, int]:
    """Build a rule for a whole word anywhere in the host or path, with lower priority than any site rule."""
    return word, f"^{word}^", verdict, 0


def _pattern_to_regex(pattern: Column) -> Column:
    start = (
        F.when(pattern.startswith("||"), r"\A(?:[^/]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    unanchored = F.regexp_replace(pattern, r"\A\|\|?", "")
    end = F.when(unanchored.endswith("|"), r"\z").otherwise("")
    body = F.regexp_replace(
        F.regexp_replace(unanchored, r"\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    return F.concat(F.lit("(?s)"), start, F.regexp_replace(body, r"\*+", ".*"), end)


def _required_tokens(pattern: Column) -> Column:
    """Extract the tokens every matching URL must contain, skipping those next to a wildcard or an unanchored end."""
    return F.regexp_extract_all(
        pattern, F.lit(f"(?<=[^A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"), F.lit(0)
    )


def _with_tokens(targets: DataFrame) -> DataFrame:
    tokens = F.array_distinct(
        F.regexp_extract_all("target", F.lit(_TOKEN_PATTERN), F.lit(0))
    )
    return targets.withColumn(
        "token", F.explode(F.array_append(tokens, _WILDCARD_TOKEN))
    )


def build_rule_index(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each valid, distinct rule with its regex `expression` and its least frequent `token` in `targets`."""
    columns = ["name", "pattern", "verdict", "priority"]
    rules = (
        rules.select(*columns)
        .dropna(subset=["pattern", "verdict"])
        .fillna(0, ["priority"])
    )
    rule_tokens_df = rules.withColumn(
        "token", F.explode_outer(_required_tokens(F.col("pattern")))
    ).fillna(_WILDCARD_TOKEN, ["token"])
    distinct_tokens_df = broadcast_if_small(rule_tokens_df.select("token").distinct())
    counts_df = (
        _with_tokens(targets)
        .join(distinct_tokens_df, "token", "semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index_df = (
        rule_tokens_df.join(counts_df, "token", "left")
        .groupBy(*columns)
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    return index_df.withColumn("expression", _pattern_to_regex(F.col("pattern")))


def classify_urls(
    urls: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the applied `rule` name and its `verdict` (null and `default` if no rule matches).

    `rules` has the columns `name`, `pattern`, `verdict` and `priority`. The matching rule with the highest priority
    applies; ties prefer `block` over `allow`, then the name that sorts last. Rules without a pattern or verdict are
    ignored, and a null priority is treated as 0.

    A URL that is null or has no `://` gets an empty host and path. URLs are matched in full, regardless of length.
    Duplicates are evaluated once but all rows are preserved. Existing columns with these names are overwritten.
    """
    host = url_host(url_column)
    path = url_path(url_column)
    targets = urls.select(F.concat(host, path).alias("target")).distinct()
    candidates_df = _with_tokens(targets).join(
        broadcast_if_small(build_rule_index(rules, targets), rules.count()), "token"
    )
    matches_df = candidates_df.filter(F.regexp_like("target", "expression"))
    top_rule = F.max(F.struct("priority", "verdict", F.col("name").alias("rule")))

    join_key = unique_column_name(urls, "target")
    result_column = unique_column_name(urls, "result")
    verdicts_df = aggregate_for_skew_join(
        matches_df, ["target"], {result_column: top_rule}
    ).withColumnRenamed("target", join_key)
    joined_df = urls.withColumn(join_key, F.concat(host, path)).join(
        verdicts_df, join_key, "left"
    )
    new_columns = {
        "host": host,
        "path": path,
        **extract_struct_fields(result_column, ["rule", "verdict"]),
    }
    return joined_df.withColumns(
        new_columns | {"verdict": F.coalesce(new_columns["verdict"], F.lit(default))}
    ).drop(join_key, result_column)
