"""Test quality metrics against pure Python and cutoffs against their false rejection bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from gatehold.llm import jobs
from gatehold.llm.corpus import null_safe_group_key
from gatehold.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    compute_quality_metrics,
)
from gatehold.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    make_labels_df,
    read_docs,
    read_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
NOISE_RULES = {"noise": Rule("noise", 1.0)}


def base_counts(doc):
    text = doc.text or ""
    words = split_words(doc.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def make_metrics_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "doc_id long, lang string, noise double, quality int"
    )
    return df.withColumns(
        {"stratum_key": null_safe_group_key(col("lang")), "base_failed": lit(False)}
    )


def test_filters_low_quality_documents_from_sample_corpus(spark, sample_dir):
    rows = jobs.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row[:7] for row in rows) == sorted(
        map(base_counts, read_docs(sample_dir))
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_unlabeled_edge_case_rows_use_only_base_rules(spark, awkward):
    rng = random.Random(0)
    noisy_docs = [
        Doc(n, "".join(rng.choices("ab# \n\r", k=n))) for n in range(100, 200)
    ]
    docs_df = make_documents_df(spark, awkward + noisy_docs)
    rows = evaluate_quality(
        docs_df, make_labels_df(spark, [(None, 1), (7, None)], "quality")
    ).collect()
    actual = Counter(tuple(row[name] for name in BASE_COLUMNS) for row in rows)
    assert actual == Counter(map(base_counts, awkward + noisy_docs))
    assert all(row.kept != row.base_failed for row in rows)
    physical_plan = (
        compute_quality_metrics(docs_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan)


def test_binomial_cdf_matches_exact_sum(spark):
    cases = [(0, 59), (3, 200), (40, 1000), (0, 0)]
    cases_df = create_local_dataframe(
        spark, [*cases, (49_999, 1_000_000)], "k long, n long"
    )
    actual = [
        row[0]
        for row in cases_df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    ]
    expected = [
        sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert actual[:-1] == pytest.approx(expected, rel=1e-9)
    assert actual[-1] == pytest.approx(0.5, abs=0.002)


def test_cutoffs_bound_false_rejection_rate_on_unseen_documents(spark, as_if_huge):
    rng = random.Random(0)
    strata = [
        ("calm", 0.5, 3000),
        (None, 4.0, 3000),
        ("rare", 1.0, 300),
        ("rarer", 1.0, 300),
    ]

    def generate_metrics_df():
        rows = [
            (lang, scale * rng.expovariate(1) * (1 if is_good else 4), is_good)
            for lang, scale, size in strata
            for is_good in (0, 0, 0, 1, 1) * (size // 5)
        ]
        return make_metrics_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
        )

    calibration_df = generate_metrics_df()
    cutoffs_df = calibrate_cutoffs(
        calibration_df.drop("quality"), calibration_df, NOISE_RULES
    )
    cutoffs = {
        row.stratum_key and tuple(row.stratum_key): row for row in cutoffs_df.collect()
    }
    assert cutoffs[False, "calm"].step < cutoffs[None].step < cutoffs[True, None].step
    assert cutoffs[None].n_good == 240
    assert all(row.p_value <= 0.05 / 3 for row in cutoffs.values())

    result_df = apply_cutoffs(generate_metrics_df(), cutoffs_df, NOISE_RULES)
    rejection_rates_df = result_df.groupBy("stratum", "quality").agg(
        avg(1 - col("kept").cast("int"))
    )
    for _, is_good, rejection_rate in rejection_rates_df.collect():
        assert rejection_rate <= 0.05 if is_good else rejection_rate > 0.2


def test_cutoffs_reject_no_documents_with_insufficient_labels(spark):
    metrics_df = make_metrics_df(
        spark, [(n, "en", 100.0 * (n % 2), 1 - n % 2) for n in range(2 * 58)]
    )
    cutoffs_df = calibrate_cutoffs(metrics_df.drop("quality"), metrics_df, NOISE_RULES)
    assert (
        apply_cutoffs(metrics_df, cutoffs_df, NOISE_RULES).where("NOT kept").count()
        == 0
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        evaluate_quality(no_docs, make_labels_df(spark, [], "quality")).collect() == []
    )
