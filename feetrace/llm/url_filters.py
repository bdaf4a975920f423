"""URL filtering against large allowlists and blocklists.

Running every rule's regex on every URL costs O(rules * URLs). Instead, each rule is indexed by one
literal token that any matching URL must contain, choosing the least frequent in the input URLs.
An equi-join on a URL's tokens then finds its few candidate rules, and only their regexes are
evaluated. Everything uses built-in Spark expressions.

There are two kinds of rule:

- A `site` rule is a host and a path prefix, such as `example.com/en/`. It matches that host and
  all its subdomains. The path is case-sensitive.
- A `pattern` rule matches anywhere in the host, path and query, case-insensitively. As in ad
  blocker filter lists, `*` matches any text and `^` matches a separator or either end.

Site rules take precedence over patterns, then longer rules over shorter, then `block` over `allow`.

Edge cases: a URL that is null or has no '://' has an empty host and path and gets the default
verdict. Every row is evaluated, so null ids and duplicate rows are preserved. Rules that are empty
or contain a null are ignored, and duplicate rules count once. Empty `pages` gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.llm.text import lower_ascii, sanitize_text
from feetrace.operators.skew import find_salt, join_lookup
from feetrace.storage.scratch import pin_as_table

ALLOW, BLOCK = "allow", "block"

# URL patterns that rarely lead to useful training text.
DEFAULT_PATTERNS = dict.fromkeys(
    [
        "^casino^",
        "^porn^",
        "^xxx^",
        "^viagra^",
        "^adserver^",
        "/ads/",
        "/wp-admin/",
        "/wp-login.php^",
        "/login^",
        "/cart^",
        "/checkout^",
        "/search?*q=",
        "^sessionid=",
        "^phpsessid=",
        "/download/*.exe^",
    ],
    BLOCK,
)

_TOKEN_PATTERN = "[a-z0-9]+"
# A token next to '*' or at either end of a pattern may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL's tokens so that rules without a whole token are still evaluated.
_CATCH_ALL_TOKEN = ""


def build_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str],
    patterns: Mapping[str, str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Build the rules for `evaluate_urls` from mappings of site rules and patterns to verdicts."""

    def to_rules_df(kind: str, verdicts: Mapping[str, str]) -> DataFrame:
        entries = F.map_from_arrays(
            F.lit(list(verdicts)), F.lit(list(verdicts.values()))
        )
        pairs = F.explode(entries.cast("map<string, string>")).alias("rule", "verdict")
        return spark.range(1, numPartitions=1).select(F.lit(kind).alias("kind"), pairs)

    return to_rules_df("site", sites).union(to_rules_df("pattern", patterns))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path` and the `verdict` for the `url` of each row in `pages`.

    `rules` has the columns `kind`, `rule` and `verdict`. The result includes the `kind` and `rule`
    of the highest-precedence match. If nothing matches, both are null and the verdict is `default`.
    """
    urls = _parse_urls(pages)
    tokens = urls.select("page", "address", F.explode(_url_tokens()).alias("token"))
    rule_index = pin_as_table(index_rules(rules, tokens))
    salt = find_salt(tokens, ["token"], spread_by=["page"])
    sort_keys = [F.col("kind") == "site", F.length("rule"), F.col("verdict") == BLOCK]
    precedence = F.struct(*sort_keys, "kind", "rule", "verdict")
    best_matches = (
        join_lookup(tokens, rule_index, ["token"], "inner", salt)
        .filter(F.regexp_like("address", "regex"))
        .groupBy("page")
        .agg(F.max(precedence).alias("winner"))
    )
    return join_lookup(urls, best_matches, ["page"]).select(
        "page.page_id",
        "host",
        "path",
        "winner.kind",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent `token` in `url_tokens`."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    is_valid = F.col("kind").isin("site", "pattern") & F.col("verdict").isin(
        ALLOW, BLOCK
    )
    literal_tokens = F.regexp_extract_all(
        lower_ascii(rule),
        F.when(is_site, _site_token_pattern()).otherwise(_WHOLE_TOKEN_PATTERN),
        0,
    )
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    regex = (
        F.when(
            ~is_valid,
            F.raise_error(F.concat(F.lit("unknown kind or verdict in rule "), rule)),
        )
        .when(is_site, _site_regex(rule))
        .otherwise(_pattern_regex(rule))
    )
    return (
        rules.select("kind", "rule", "verdict")
        .dropna()
        .filter(rule != "")
        .withColumn("token", F.explode_outer(literal_tokens))
        .join(frequencies, "token", "left")
        .groupBy("kind", "rule", "verdict")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_CATCH_ALL_TOKEN)).alias("token")
        )
        .withColumn("regex", regex)
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse the URL of each `page` into `host`, `path` and `address` (host + path + query)."""
    url = sanitize_text("url")
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", n) for n in (1, 2, 3)
    )
    return pages.select(
        F.struct("page_id", F.xxhash64(url).alias("url_hash")).alias("page"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        F.concat(lower_ascii(host), path, query).alias("address"),
    )


def _url_tokens() -> Column:
    tokens = F.regexp_extract_all(
        lower_ascii(F.col("address")), F.lit(_TOKEN_PATTERN), 0
    )
    return F.array_append(F.array_distinct(tokens), _CATCH_ALL_TOKEN)


def _site_token_pattern() -> Column:
    """Return the regex for a site rule's whole tokens. Its path prefix may end mid-token."""
    return F.when(
        F.col("rule").contains("/"), f"{_TOKEN_PATTERN}(?=[^a-z0-9])"
    ).otherwise(_TOKEN_PATTERN)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_regex(rule: Column) -> Column:
    host = F.substring_index(rule, "/", 1)
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    subdomains = F.lit(r"\A(?:[^/?]*\.)?")
    end_of_host = F.lit("(?![^/?])")
    return F.concat(
        subdomains, _escape_regex(lower_ascii(host)), end_of_host, _escape_regex(path)
    )


def _pattern_regex(rule: Column) -> Column:
    with_wildcards = F.replace(_escape_regex(rule), F.lit(r"\*"), F.lit(".*"))
    with_separators = F.replace(
        with_wildcards, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")
    )
    return F.concat(F.lit("(?is)"), with_separators)
