"""Quality rules compute metrics on the full text and remove only per-host boilerplate lines."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from starkeep.llm.quality_rules import (
    QualityRules,
    apply_rules,
    filter_and_clean,
    with_text_metrics,
)
from starkeep.llm.queries import quality_verdicts
from starkeep.llm.sql import TEXT_MEASURES
from tests.llm.corpus import DOCUMENTS_SCHEMA, column_values, documents, prose
from tests.support import row_multiset, create_df, explain_plan

FOOTER = "Page 3 of 9 | All rights reserved"


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_text_metrics_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(TEXT_MEASURES)
    verdicts_df = quality_verdicts(spark, data_dir)
    assert row_multiset(verdicts_df.select(*expected.columns)) == row_multiset(
        expected.fetchall()
    )
    assert verdicts_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert "Python" not in explain_plan(verdicts_df)


def test_words_in_overlapping_ngrams_are_counted_once(spark):
    expected_counts = {
        "a a a": 0,
        "a a a a": 4,
        "a b c x a b c": 6,
        "a b c d a b c d e": 8,
    }
    expected_counts |= {"a b c A b c": 0, "a b\nc a\tb c": 6}
    metrics_df = with_text_metrics(documents(spark, expected_counts))
    assert column_values(metrics_df, "n_repeat_words") == list(expected_counts.values())


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    num_words = 300_000
    ngram_cols = [
        concat(lit("w"), (col("id") + offset).cast("string")) for offset in range(3)
    ]
    assert (
        spark.range(num_words - 2).select(F.hash(*ngram_cols)).distinct().count()
        < num_words - 2
    )
    text = " ".join(f"w{n}" for n in range(num_words))
    metrics_df = with_text_metrics(documents(spark, [text, f"{text} w7 w8 w9"]))
    assert column_values(metrics_df, "n_repeat_words") == [0, 6]


def test_lines_without_letters_do_not_shift_removed_line_index(spark):
    template = "\n 12 \r\n\u2028\n\nİΣ {}\n"
    texts = [template.format(prose(n)) + f"{FOOTER}\n\x0b\n" for n in range(6)]
    result_df = apply_rules(documents(spark, texts))
    assert column_values(result_df, "clean_text") == [
        text.replace(f"{FOOTER}\n", "") for text in texts
    ]
    assert column_values(result_df, "n_removed_words") == [len(FOOTER.split())] * 6


def test_boilerplate_is_removed_per_host(spark):
    footers = [FOOTER, FOOTER.upper(), "page 4 of 10, all rights reserved.\r"] * 2
    above_threshold = [
        (n, f"{prose(n)}\n\n---\n{footer}", "aa", None)
        for n, footer in enumerate(footers)
    ]
    below_threshold = [
        (n, f"{FOOTER}\n{prose(n)}\n{FOOTER}", "aa", "quiet") for n in range(10, 15)
    ]
    cleaned_rows = [(n, f"{prose(n)}\n\n---", "aa", None) for n in (*range(6), 0)]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*above_threshold, above_threshold[0], *below_threshold],
    )
    assert row_multiset(filter_and_clean(docs_df)) == row_multiset(
        cleaned_rows + below_threshold
    )


def test_boilerplate_must_exceed_max_line_share(spark):
    docs_df = documents(
        spark, [prose(n) + f"\n{FOOTER}" * (n < 10) for n in range(100)]
    )
    for max_share, expected_removed in ((0.1, 0), (0.09, 10)):
        result_df = apply_rules(docs_df, QualityRules(max_line_share=max_share))
        assert sum(column_values(result_df, "n_removed_lines")) == expected_removed


def test_footer_is_removed_regardless_of_host_size(spark):
    host_sizes = {"small": 10, "hot": 1_000}
    clean_rows = [
        (n, prose(n), "aa", host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]
    rows = [
        (n, text + f"\n{FOOTER}" * (n < 6), lang, host)
        for n, text, lang, host in clean_rows
    ]
    assert row_multiset(
        filter_and_clean(create_df(spark, DOCUMENTS_SCHEMA, rows))
    ) == row_multiset(clean_rows)


def make_near_duplicates(seed, count):
    """Generate synthetic variants of one text, each with a unique word appended to one line."""
    lines = prose(seed, 240).split("\n")
    return [
        "\n".join(
            line + f" x{'q' * n}" * (index == n % len(lines))
            for index, line in enumerate(lines)
        )
        for n in range(count)
    ]


def test_each_near_duplicate_cluster_keeps_one_document_with_only_footer_removed(spark):
    large_cluster = make_near_duplicates(-1, 300)
    small_cluster = make_near_duplicates(-2, 8)
    unique_texts = list(map(prose, range(900)))
    cleaned_df = filter_and_clean(
        documents(
            spark,
            [
                f"{text}\n{FOOTER}"
                for text in large_cluster + small_cluster + unique_texts
            ],
        )
    )
    assert column_values(cleaned_df, "text") == [
        large_cluster[0],
        small_cluster[0],
        *unique_texts,
    ]


def test_retained_near_duplicate_passes_other_rules(spark):
    body = prose(0, 48)
    texts = [body, *(f"{body}\nSeen by x{'q' * n}" for n in range(8))]
    result_df = apply_rules(documents(spark, [*texts, texts[1]]))
    assert column_values(result_df, "kept") == [False, True] + [False] * 7 + [True]


def test_near_duplicate_cluster_keeps_representative_when_quoted_by_another_page(spark):
    duplicate_texts = make_near_duplicates(-1, 30)
    cleaned_df = filter_and_clean(
        documents(spark, [f"{prose(-1, 240)}\n{prose(1, 240)}", *duplicate_texts])
    )
    assert column_values(cleaned_df, "text") == [prose(1, 240), duplicate_texts[0]]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    docs_df = documents(spark, [prose(1)] * 300 + [prose(n) for n in range(2, 30)])
    assert row_multiset(filter_and_clean(docs_df)) == row_multiset(docs_df)


def test_documents_depleted_by_boilerplate_removal_are_rejected(spark):
    boilerplate = prose(0, 120)
    texts = [
        f"{boilerplate}\n{prose(n, num_words)}"
        for n, num_words in enumerate([12, 48, 60, 96, 96, 96], 1)
    ]
    result_df = apply_rules(documents(spark, [*texts, boilerplate, None]))
    assert column_values(result_df, "n_removed_words") == [120] * 7 + [0]
    assert column_values(result_df, "depleted") == [
        True,
        True,
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert column_values(result_df, "kept") == [
        False,
        False,
        True,
        True,
        True,
        True,
        False,
        False,
    ]
    assert column_values(result_df, "clean_text")[-2:] == ["", None]
