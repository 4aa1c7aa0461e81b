"""Quality rule ledger: compute text metrics once, then make all filtering decisions from a bitmask.

``build_ledger`` records each document's metrics and one failure bit per rule. With the ledger stored, a policy reduces
to two masks, and an ablation is an aggregation over the few distinct bitmasks. All logic runs as Spark SQL expressions.
"""

import functools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rows import evaluate_once, explode_structs, record
from flagfall.llm.documents import text_or_empty

_DOUBLINGS = 3
WINDOW_WORDS = 2**_DOUBLINGS

_SPACE = r"\x20\x09-\x0D"

# Failure condition for each rule. A rule's position determines its bit, so stored ledgers stay valid only if this
# mapping is append-only and existing rules are never modified.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "few_letters": "10 * n_non_letters > 4 * word_chars",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "no_sentences": "n_sentence_ends = 0",
}


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``hard`` rule and at most ``tolerated`` of the ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0
    rules: Mapping[str, str] = field(default_factory=lambda: RULES)

    def keeps(self, failure_bits: Column) -> Column:
        hard, soft = (
            failure_bits.bitwiseAND(rule_bitmask(names, self.rules))
            for names in (self.hard, self.soft)
        )
        return (hard == 0) & (F.bit_count(soft) <= self.tolerated)

    def known_failures(self) -> Column:
        """Return the ledger's failure bits. The query fails if the ledger predates a rule this policy requires."""
        required = rule_bitmask(self.hard + self.soft, self.rules)
        error = F.raise_error(
            F.lit(
                f"the ledger lacks rules that policy {self.version} needs; build it again"
            )
        )
        return F.when(
            F.col("evaluated_bits").bitwiseAND(required) == required,
            F.col("failure_bits"),
        ).otherwise(error)


BASE_POLICY = Policy(version=1, hard=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    version=2,
    hard=(
        *BASE_POLICY.hard,
        "repeated_lines",
        "many_symbols",
        "mostly_capitals",
        "few_letters",
    ),
    soft=("many_digits", "odd_word_length", "small_vocabulary", "no_sentences"),
    tolerated=1,
)


def rule_bitmask(names: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    return sum(1 << list(rules).index(name) for name in set(names))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and metrics over its full text. All metrics are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once in the
    text. Rows are processed independently, so null or duplicate ids and extra columns do not affect the result.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars(character_class: str) -> Column:
        return F.length("uncommon") - F.length(
            F.regexp_replace("uncommon", f"{character_class}+", "")
        )

    # Normalize whitespace first: splitting on a single character avoids regex matching.
    normalized_text = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    tokenized_df = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        evaluate_once(
            words=F.array_remove(F.split(normalized_text, " "), ""),
            lines=F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
            # No character class below matches a space or a-z, so strip those once to leave far less text to scan.
            uncommon=F.regexp_replace(text, "[a-z ]+", ""),
        ),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(rf"[^\p{{L}}{_SPACE}\p{{M}}]"),
        "n_digits": count_chars("[0-9]"),
        "n_sentence_ends": count_chars("[.!?。।]"),
    }
    return _with_repeat_starts(tokenized_df).select(
        "doc_id",
        evaluate_once(
            **{name: metric.cast("bigint") for name, metric in metrics.items()}
        ),
    )


def _with_repeat_starts(tokenized_df: DataFrame) -> DataFrame:
    """Add the sorted start offsets of windows that occur more than once, or null if there are none.

    Window hashes are built by repeatedly doubling the width. Only windows with a duplicate hash are compared as text.
    """
    words, hashes = F.col("words"), F.col("hashes")

    def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
        return df.select(
            *(name for name in df.columns if name not in columns),
            evaluate_once(**columns),
        )

    def hash_pairs(spans: Column, width: int) -> Column:
        count = F.greatest(F.size(spans) - width, F.lit(0))
        return F.zip_with(
            F.slice(spans, 1, count),
            F.slice(spans, 1 + width, count),
            lambda a, b: F.xxhash64(a, b),
        )

    def extract_window(start: Column) -> Column:
        return record(
            window=F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)),
            start=start,
        )

    df = with_columns_once(tokenized_df, hashes=hash_pairs(words, 1))
    for level in range(1, _DOUBLINGS):
        df = with_columns_once(df, hashes=hash_pairs(hashes, 2**level))
    hashed = F.transform(
        hashes, lambda window_hash, start: record(window=window_hash, start=start)
    )
    df = with_columns_once(
        df,
        in_order=F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(hashed)
        ),
    )
    df = with_columns_once(
        df,
        in_order=F.sort_array(
            F.transform(_repeated_starts(F.col("in_order")), extract_window)
        ),
    )
    return with_columns_once(
        df, repeat_starts=F.sort_array(_repeated_starts(F.col("in_order")))
    )


def _repeated_starts(sorted_windows: Column) -> Column:
    """Return the ``start`` of each entry in a sorted array whose ``window`` equals that of an adjacent entry."""

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return F.filter(sorted_windows, is_repeated)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at sorted ``starts``, clipping each window at the next start."""
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.coalesce(
        F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length), F.lit(0)
    )


def build_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Extend ``compute_quality_metrics`` with ``failure_bits`` and ``evaluated_bits``, the mask of evaluated rules."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = (
        F.when(F.expr(condition), rule_bitmask([name], rules)).otherwise(0)
        for name, condition in rules.items()
    )
    return compute_quality_metrics(docs).withColumns(
        {
            "failure_bits": functools.reduce(
                Column.bitwiseOR, bits, F.lit(0).cast("bigint")
            ),
            "evaluated_bits": F.lit(rule_bitmask(rules, rules)).cast("bigint"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(policy.known_failures()),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute per-rule ablation statistics for a policy. An empty ledger returns no rows.

    ``failed`` counts documents that fail the rule. ``rescued`` and ``rescued_words`` count the additional documents
    and words that would be kept without it. ``implied_bits`` marks the rules that all of its failing documents fail;
    any other rule in that mask subsumes this one.
    """
    bitmask_counts_df = ledger.groupBy(policy.known_failures().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = (
        record(rule=F.lit(name), bit=F.lit(1 << i).cast("bigint"))
        for i, name in enumerate(policy.rules)
    )
    failure_bits = F.col("bits")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_rescued = ~policy.keeps(failure_bits) & policy.keeps(
        failure_bits.bitwiseAND(F.bitwise_not(rule_bit))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts_df.select("*", explode_structs(*rule_structs))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", is_rescued).alias("rescued"),
            sum_if("words", is_rescued).alias("rescued_words"),
            F.bit_and(F.when(fails_rule, failure_bits)).alias("implied_bits"),
        )
    )
