"""Quality rules with risk-controlled cutoffs, following Angelopoulos et al., "Learn then Test" (2021).

A rule rejects a document whose metric exceeds a cutoff. A *ladder* is a rule set whose cutoffs are tightened
together in steps, so each step rejects a superset of the previous step. There is one rule set with all rules, plus
a leave-one-out set per rule for strata that the rule does not suit. The rule sets are fixed before any label is
seen, so all labelled documents serve as a holdout set.

Within each stratum, a step is *certified* if an exact binomial test rejects the null hypothesis that its false
rejection rate on good documents exceeds `max_false_rejection`. Each rule set uses fixed-sequence testing, and
`error_chance` is split across all rule sets and strata (Bonferroni correction). With probability at least
1 - `error_chance`, all certified steps therefore meet the limit, and the best can be selected without further
correction. The labelled texts must be a random sample of their stratum.

This module uses only DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    col,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    map_from_arrays,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starweir.llm.corpus import (
    prepare_join_lookup,
    aggregate_quality_labels,
    save,
    save_with_count,
    text_or_empty,
)
from starweir.llm.text_measures import text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEPS = 20
_TERMS_PER_FOLD = 4096


@dataclass(frozen=True)
class Rule:
    """An upper limit on the ratio of two `text_counts`, calibrated between a lenient and a strict cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def measure(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))

    def cutoff(self, step: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * step / (STEPS - 1)

    def steps_passed(self) -> Column:
        return size(
            F.filter(_all_steps(), lambda step: self.measure() <= self.cutoff(step))
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.7, strict=0.15),
    Rule("non_letters", "n_non_letters", "word_chars", lenient=0.7, strict=0.2),
    Rule("word_length", "word_chars", "n_words", lenient=30.0, strict=10.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.3),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Limits the false rejection rate of all strata to `max_false_rejection`, with confidence 1 - `error_chance`.

    The limit applies to the calibrated rules, and therefore to texts that pass the two fixed rules.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    error_chance: float = 0.1
    rules: Sequence[Rule] = RULES

    def ladders(self) -> list[list[Rule]]:
        leave_one_out = [
            [rule for rule in self.rules if rule != excluded] for excluded in self.rules
        ]
        return [list(self.rules), *filter(None, leave_one_out)]


def evaluate_documents(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the `measure_documents` columns, `broken_rules` (failed rule names) and `kept` for each input row.

    `base_failed` flags rows that fail either fixed rule: fewer than 50 words, or more than half of the words in
    repeated windows. Null or empty text is therefore always rejected. A metric equal to its cutoff passes. Null is
    treated as a separate stratum, and a stratum with too few labels to certify any step uses only the fixed rules.
    Each row is evaluated on its own full text, even if its id is null or duplicated. Other columns are ignored,
    and empty input returns no rows.
    """
    metrics = save(measure_documents(documents, policy), "text-counts")
    return _with_verdicts(metrics, calibrate(metrics, labels, policy), policy)


def drop_rejected(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with all their columns.

    The labelled texts are measured first to calibrate the cutoffs. All rows are then evaluated during the scan, so
    filtering needs no shuffle however many rows are rejected. Documents are shuffled only to look up the labelled
    texts when the labels are too large to broadcast.
    """
    labelled_ids = prepare_join_lookup(
        aggregate_quality_labels(labels).select("doc_id"), "labelled-ids"
    )
    holdout = measure_documents(documents.join(labelled_ids, "doc_id", "semi"), policy)
    metrics = _with_counts(
        documents, struct("*").alias("row"), col(policy.stratum).alias("stratum")
    )
    return (
        _with_verdicts(metrics, calibrate(holdout, labels, policy), policy)
        .filter("kept")
        .select("row.*")
    )


def measure_documents(
    documents: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, the `text_counts` and `base_failed` for each input row."""
    stratum = col(policy.stratum).alias("stratum")
    text_hash = xxhash64("text").alias("text_hash")
    return _with_counts(documents, col("doc_id"), stratum, text_hash)


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the selected `cutoffs` by rule name, with test statistics, for each stratum with a certified step.

    The statistics are `good`, `good_rejected`, `bad_rejected` and `p_value`. The certified step that maximizes
    `bad_rejected - good_rejected` is selected, with ties going to the most lenient. Duplicate texts are not
    independent samples, so they count once.
    """
    steps_passed = [rule.steps_passed().alias(rule.name) for rule in policy.rules]
    holdout = (
        metrics.filter(~col("base_failed"))
        .join(prepare_join_lookup(aggregate_quality_labels(labels), "labels"), "doc_id")
        .select("stratum", "text_hash", "good", *steps_passed)
        .groupBy("stratum", "text_hash", *(rule.name for rule in policy.rules))
        .agg(F.max("good").alias("good"))
    )
    rejection_counts, n_tests = save_with_count(
        _count_rejections_by_step(holdout, policy), "rejections"
    )
    # A count at or above its mean has a p-value over 0.5, so skip the expensive CDF sum for it.
    candidates = rejection_counts.filter(
        col("good_rejected") < policy.max_false_rejection * col("good")
    )
    p_value = binomial_cdf(
        col("good_rejected"), col("good"), policy.max_false_rejection
    )
    # P-values never decrease as cutoffs tighten, so fixed-sequence testing certifies exactly the steps with p <= alpha.
    alpha = policy.error_chance / max(n_tests // STEPS, 1)
    certified = candidates.withColumn("p_value", p_value).filter(
        col("p_value") <= alpha
    )
    cutoffs = array(*(_cutoffs_at(rules, col("step")) for rules in policy.ladders()))[
        col("ladder")
    ]
    result = struct(
        cutoffs.alias("cutoffs"), "good", "good_rejected", "bad_rejected", "p_value"
    )
    sort_key = struct(col("good_rejected") - col("bad_rejected"), "step", "ladder")
    return (
        certified.groupBy("stratum")
        .agg(min_by(result, sort_key).alias("best"))
        .select("stratum", "best.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability of at most `successes`, summing in log space to avoid underflow.

    With r(i) the ratio of term i to term i - 1, the sum is term 0 times 1 + r(1) * (1 + r(2) * (1 + ...)).
    It is evaluated from the innermost term outwards (Horner's method), in chunks of a few thousand terms.
    """

    def add_term(acc: Column, i: Column) -> Column:
        log_product = (
            acc + log((trials - i + 1) / i) + math.log(probability / (1 - probability))
        )
        return greatest(log_product, lit(0.0)) + log1p(exp(-F.abs(log_product)))

    def add_chunk(acc: Column, upper: Column) -> Column:
        return aggregate(
            sequence(upper, greatest(upper - _TERMS_PER_FOLD + 1, lit(1))),
            acc,
            add_term,
        )

    upper_bounds = sequence(successes, lit(1), lit(-_TERMS_PER_FOLD))
    log_series = when(
        successes > 0, aggregate(upper_bounds, lit(0.0), add_chunk)
    ).otherwise(0.0)
    return exp(trials * math.log1p(-probability) + log_series)


def _with_counts(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    counts = documents.select(
        *passthrough_cols, inline(array(text_counts(text_or_empty())))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _with_verdicts(
    metrics: DataFrame, calibration: DataFrame, policy: RiskPolicy
) -> DataFrame:
    cutoffs = prepare_join_lookup(calibration.select("stratum", "cutoffs"), "cutoffs")
    joined = metrics.join(
        cutoffs, metrics["stratum"].eqNullSafe(cutoffs["stratum"]), "left"
    )
    violations = (
        when(rule.measure() > col("cutoffs")[rule.name], rule.name)
        for rule in policy.rules
    )
    evaluated = joined.select(
        metrics["*"], array_compact(array(*violations)).alias("broken_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def _count_rejections_by_step(holdout: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Count good texts, rejected good texts and rejected bad texts per stratum, rule set and step."""
    steps_passed = array(
        *(
            array_min(array(*(rule.name for rule in rules)))
            for rules in policy.ladders()
        )
    )
    histogram = (
        holdout.select(
            "stratum", "good", posexplode(steps_passed).alias("ladder", "steps_passed")
        )
        .groupBy("stratum", "good", "ladder", "steps_passed")
        .count()
    )
    is_good = col("good")
    is_rejected = col("steps_passed") <= col("step")
    conditions = {
        "good": is_good,
        "good_rejected": is_good & is_rejected,
        "bad_rejected": ~is_good & is_rejected,
    }
    return (
        histogram.withColumn("step", explode(_all_steps()))
        .groupBy("stratum", "ladder", "step")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def _all_steps() -> Column:
    return sequence(lit(0), lit(STEPS - 1))


def _cutoffs_at(rules: Sequence[Rule], step: Column) -> Column:
    return map_from_arrays(
        lit([rule.name for rule in rules]),
        array(*(rule.cutoff(step) for rule in rules)),
    )
