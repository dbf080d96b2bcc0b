import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    word_ngrams,
    split_words,
)
from tillstar.llm.rules import Threshold, apply_quality_rules


def counts(text: str | None) -> tuple[int, ...]:
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(word_ngrams(text, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(word_ngrams(text, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(split_words(text)),
        len("".join(split_words(text))),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a\na\n \n \na \na\r\na\r",
        "#*$ <b> 100% a|b & c",
        "one two",
    ]
    result_rows = apply_quality_rules(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert len(result_rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result_rows:
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == counts(row.text)


def test_low_quality_texts_fail_expected_rules(spark):
    # The low-quality texts are synthetic.
    expected_failures = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["n_words"],
        None: ["n_words"],
        generate_text(1, 100).replace(".", "##"): ["symbols_per_word"],
        " ".join(f"word{i}" for i in range(80)): ["stop_word_share"],
        f"{generate_text(1, 40)} {generate_text(1, 40)}": ["repeated_word_share"],
        generate_text(1, 100) + "\nMenu" * 5: ["duplicate_line_share"],
        "\n".join(f"- {generate_text(line, 12)}" for line in range(8)): [
            "bullet_line_share"
        ],
        "\n".join(f"{generate_text(line, 10)}..." for line in range(8)): [
            "ellipsis_line_share"
        ],
    }
    result_rows = apply_quality_rules(
        documents(spark, enumerate(expected_failures))
    ).collect()
    assert {row.text: row.failed for row in result_rows} == expected_failures
    assert [row.text for row in result_rows if row.kept] == [generate_text(1, 50)]


def test_custom_rules_run_without_shuffle_or_python_udf(spark):
    docs = spark.range(5).selectExpr("repeat('word ', id) AS text")
    result_df = apply_quality_rules(docs, [Threshold("n_words", lowest=2, highest=3)])
    assert [row.kept for row in result_df.collect()] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    with pytest.raises(ValueError, match="n_verbs"):
        apply_quality_rules(docs, [Threshold("n_verbs", lowest=1)])
