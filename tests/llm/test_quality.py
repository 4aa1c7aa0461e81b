"""Tests for the quality rule ledger, checked against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from flagfall.llm import quality, queries
from flagfall.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    ablate,
    apply_policy,
    build_ledger,
    rule_bitmask,
)
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    documents,
    generate_text,
    stored_rows,
    write_corpus,
)

LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": " ".join([generate_text(2, 18)] * 2 + [generate_text(3)]),
    "repeated_lines": "\n".join(f"{generate_text(line, 9)}\nmenu" for line in range(6)),
    "many_symbols": generate_text(4).replace(".", ". | #"),
    "mostly_capitals": generate_text(5).upper(),
    "few_letters": generate_text(6).replace(" ", "----- "),
    "many_digits": generate_text(7).replace(" ", "17 "),
    "odd_word_length": generate_text(8).replace(" ", "anstanstanst "),
    "small_vocabulary": " ".join(
        random.Random(9).choices(generate_text(9, 18).split(), k=200)
    ),
    "no_sentences": generate_text(10).replace(".", ""),
}


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark, tmp_path, city_archive):
    rng = random.Random(1)
    random_rows = [
        (n, "".join(rng.choices(["a ", "a ", "b\n", "\r\n", "<é\t"], k=n)))
        for n in range(100, 300)
    ]
    rows = random_rows + stored_rows(city_archive)
    ledger = queries.quality_ledger(
        spark, write_corpus(tmp_path, documents=make_edge_case_docs(spark, rows))
    )
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text, *_ in EDGE_CASE_ROWS + rows
    ]
    assert_same_rows(ledger.select(ledger.columns[:7]), expected)
    assert ledger.filter("base_failed AND kept").isEmpty()


def test_current_policy_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, city_archive
):
    decisions = (
        queries.quality_ledger(spark, city_archive)
        .filter("NOT base_failed")
        .selectExpr("doc_id", "int(kept)")
    )
    labels = queries.read_table(spark, city_archive, "labels")
    keep_rates = dict(
        collect_tuples(decisions.join(labels, "doc_id").groupBy("quality").avg("kept"))
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.25


def test_each_rule_sets_its_own_bit_and_policies_differ_on_same_ledger(spark):
    ledger = build_ledger(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(0)]))
    ).cache()
    assert dict(collect_tuples(ledger.select("doc_id", "failure_bits"))) == {
        n: 1 << n for n in range(10)
    } | {10: 0}
    policy_results = (
        collect_dicts(apply_policy(ledger, policy))
        for policy in (BASE_POLICY, CURRENT_POLICY)
    )
    kept_ids = [
        {row["doc_id"] for row in rows if row["kept"]} for rows in policy_results
    ]
    assert kept_ids == [set(range(2, 11)), set(range(6, 11))]


def test_ablation_counts_documents_recovered_by_removing_each_rule(spark):
    short = LOW_QUALITY_TEXTS["too_few_words"]
    two_soft_failures = LOW_QUALITY_TEXTS["many_digits"].replace(".", "")
    ablation_df = ablate(
        build_ledger(
            documents(
                spark, enumerate([short, short, short.upper(), two_soft_failures])
            )
        )
    )
    soft_rules_mask = rule_bitmask(["many_digits", "no_sentences"])
    expected = [
        ("too_few_words", 3, 2, 38, rule_bitmask(["too_few_words"])),
        (
            "mostly_capitals",
            1,
            0,
            0,
            rule_bitmask(["too_few_words", "mostly_capitals"]),
        ),
        ("many_digits", 1, 1, 60, soft_rules_mask),
        ("no_sentences", 1, 1, 60, soft_rules_mask),
    ]
    assert_same_rows(ablation_df.filter("failed > 0"), expected)


def test_policy_raises_when_ledger_lacks_required_rules(spark):
    outdated_ledger = build_ledger(
        documents(spark, [(1, generate_text(0))]), dict(list(RULES.items())[:2])
    )
    assert apply_policy(outdated_ledger, BASE_POLICY).first().kept
    with pytest.raises(PySparkException, match="lacks rules"):
        apply_policy(outdated_ledger, CURRENT_POLICY).collect()


def test_ledger_plan_has_no_python_udf_or_shuffle(spark, city_archive, capsys):
    quality.build_ledger(queries.read_table(spark, city_archive, "documents")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
