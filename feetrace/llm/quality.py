"""Rule-based quality filtering of documents and their hosts.

Each document is checked against the rules independently, and failures are then counted per host.
Raw failure rates are unreliable for hosts with few documents, so they are shrunk towards a beta
prior fitted to all hosts by the method of moments. If a host's smoothed rate is too high, all its
documents are rejected, even those that pass. Only built-in Spark expressions are used.

Edge cases: null or empty text has no words and fails as too short. Documents with a null or blank
host skip the host check. Rows are evaluated individually, so null ids and duplicate rows are
preserved, and each duplicate counts towards its host. An empty table yields an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feetrace.functions.arrays import array_sum
from feetrace.llm.rows import wrap_rows, row_key
from feetrace.llm.text import WORD_PATTERN, sanitize_text
from feetrace.storage.scratch import pin_as_table

_WINDOW_WORDS = 8
_SYMBOL = "[#*$%&|<>]"
# Salt the host join to spread each host's documents over up to this many tasks.
_HOST_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value equal to a threshold passes."""

    min_words: int = 20
    # Percentage of words covered by an 8-gram that occurs more than once.
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    # Percentage of lines that duplicate an earlier line, ignoring lines without words.
    max_duplicate_line_percent: int = 50
    # Percentage of word characters that are uppercase.
    max_capital_percent: int = 50
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5
    # Bounds on the fitted prior's effective sample size, in documents. They ensure that a single
    # document cannot get a host rejected and that a large host's own data outweighs the prior.
    prior_documents: tuple[float, float] = (5.0, 1000.0)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the `doc_id`, quality metrics and rule results for each row of `docs`.

    `base_failed` flags documents that are too short or too repetitive, `failed_rules` lists every
    failed rule, and `kept` is true if no rule failed and `host_rejected` is false. The column
    named by `host_col` may contain host names or full URLs.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules, host_col)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`."""
    rejected = (
        _apply_quality_rules(docs, row_key(docs), rules, host_col)
        .filter(~F.col("kept"))
        .select("row_key")
    )
    return (
        wrap_rows(docs, row_key(docs))
        .join(rejected, "row_key", "left_anti")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, row_id: Column, rules: QualityRules, host_col: str
) -> DataFrame:
    metrics = pin_as_table(
        docs.select(
            row_id,
            _normalize_host(F.col(host_col).cast("string")).alias("host"),
            (F.spark_partition_id() % _HOST_SALT_BUCKETS).alias("slice"),
            F.inline(F.array(_let(sanitize_text(), _quality_metrics))),
        )
    )
    failures = _rule_failures(rules)
    rule_results = metrics.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repetitive"],
            "failed_rules": F.array_compact(
                F.array(*(F.when(failed, name) for name, failed in failures.items()))
            ),
        }
    )
    host_rejected = F.zeroifnull("host_failure_rate") > rules.max_host_failure_rate
    return (
        rule_results.join(
            _host_failure_rates(rule_results, rules), ["host", "slice"], "left"
        )
        .withColumn("host_rejected", host_rejected)
        .withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected"))
        .select(
            *rule_results.drop("slice").columns,
            "host_failure_rate",
            "host_rejected",
            "kept",
        )
    )


def _normalize_host(host: Column) -> Column:
    """Return the lowercase host name without a leading 'www.', extracting it from a URL if needed."""
    url_host = F.regexp_extract(host, "://(?:[^/?#]*@)?([^/?#:]*)", 1)
    hostname = F.lower(F.trim(F.when(host.contains("://"), url_host).otherwise(host)))
    return F.nullif(F.regexp_replace(hostname, r"\Awww\.", ""), F.lit(""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _quality_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by an n-gram of length `_WINDOW_WORDS` that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (previous["words"] == ngram["words"]) | (
                following["words"] == ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(_WINDOW_WORDS)
            )

        return array_sum(F.transform(duplicate_starts, count_new_words))

    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    # Most texts have no duplicate n-grams, which comparing hashes can confirm without a sort.
    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    )
    return (
        F.when(F.size(words) <= _WINDOW_WORDS, 0)
        .when(F.size(distinct_hashes) == F.size(words) - _WINDOW_WORDS + 1, 0)
        .otherwise(
            _let(_let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _rule_failures(rules: QualityRules) -> dict[str, Column]:
    """Map each rule name to its failure condition on the metric columns."""
    word_count = F.col("n_words")
    char_count = F.col("word_chars")

    def exceeds_percent(metric_col: str, percent: int, total: Column) -> Column:
        return 100 * F.col(metric_col) > percent * total

    return {
        "too_short": word_count < rules.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", rules.max_repeat_percent, word_count
        ),
        "symbols": exceeds_percent(
            "n_symbols", rules.max_symbols_per_100_words, word_count
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", rules.max_duplicate_line_percent, F.col("n_lines")
        ),
        "capitals": exceeds_percent(
            "n_capitals", rules.max_capital_percent, char_count
        ),
        "word_length": ~char_count.between(
            rules.min_mean_word_length * word_count,
            rules.max_mean_word_length * word_count,
        ),
    }


def _host_failure_rates(rule_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's smoothed failure rate, once per salt bucket (`slice`) it appears in."""
    host_window = Window.partitionBy("host")
    host_counts = pin_as_table(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host", "slice")
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.size("failed_rules") > 0).alias("failed"),
        )
        .withColumns(
            {
                "seen": F.sum("seen").over(host_window),
                "failed": F.sum("failed").over(host_window),
                "is_first": F.col("slice") == F.min("slice").over(host_window),
            }
        )
    )
    alpha, beta = fit_beta_prior(host_counts.filter("is_first"), rules.prior_documents)
    rate = (F.col("failed") + alpha) / (F.col("seen") + alpha + beta)
    return host_counts.select("host", "slice", rate.alias("host_failure_rate"))


def fit_beta_prior(
    host_counts: DataFrame, strength_bounds: tuple[float, float]
) -> tuple[float, float]:
    """Fit a beta prior for true failure rates from one row of `seen` and `failed` counts per host.

    Hosts are weighted equally so that the largest does not dominate the prior. The expected
    sampling variance is subtracted from the variance of the observed rates.
    """
    rate = F.col("failed") / F.col("seen")
    moments = host_counts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("seen")))
    mean, variance, mean_inv_count = moments.first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = strength_bounds
    excess_var = variance - mean * (1 - mean) * mean_inv_count
    strength = (
        mean * (1 - mean) * (1 - mean_inv_count) / excess_var - 1
        if excess_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength
