"""Document quality rules: a table of thresholds compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.casts import literal
from tillstar.llm.steps import PassthroughColumns
from tillstar.llm.words import WHITESPACE_PATTERN, STOP_WORDS, WORD_PATTERN
from tillstar.operators.frames import derive

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a document's count or ratio. A ratio with a zero denominator always passes."""

    measure: str
    lowest: float | None = None
    highest: float | None = None

    @property
    def fails(self) -> str:
        value = (
            "try_divide({}, {})".format(*RATIOS[self.measure])
            if self.measure in RATIOS
            else self.measure
        )
        limits = {"<": self.lowest, ">": self.highest}
        conditions = [
            f"{value} {op} {float(limit)}D"
            for op, limit in limits.items()
            if limit is not None
        ]
        return " OR ".join(conditions) or "false"


THRESHOLDS = (
    Threshold("n_words", lowest=50),
    Threshold("mean_word_length", lowest=3, highest=12),
    Threshold("symbols_per_word", highest=0.1),
    Threshold("stop_word_share", lowest=0.05),
    Threshold("repeated_word_share", highest=0.5),
    Threshold("duplicate_line_share", highest=0.4),
    Threshold("bullet_line_share", highest=0.9),
    Threshold("ellipsis_line_share", highest=0.3),
)


def _let(name: str, value: str, body: str) -> str:
    """Return a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    A regular column could be inlined into a lambda and re-evaluated for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_exprs(stop_words: Sequence[str]) -> dict[str, str]:
    """Return the SQL expression for each count, in terms of ``text``, ``words`` and ``lines`` (those with a word)."""
    trigrams = (
        "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), "
        "(word, at) -> named_struct('words', concat_ws(' ', word, words[at + 1], words[at + 2]), 'at', at)))"
    )
    repeated_trigrams = "filter(sorted, (one, i) -> one.words IN (get(sorted, i - 1).words, get(sorted, i + 1).words))"
    repeated_positions = f"flatten(transform({repeated_trigrams}, one -> array(one.at, one.at + 1, one.at + 2)))"
    case_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(literal, ['', *case_variants]))})))",
        "n_repeat_words": _let(
            "sorted", trigrams, f"size(array_distinct({repeated_positions}))"
        ),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE r'^{WHITESPACE_PATTERN}*[-*•‣▪◦]'))",
        "n_ellipsis_lines": "size(filter(lines, line -> rtrim(' \\t\\r', line) LIKE ANY ('%...', '%…')))",
    }


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts used by the rules, ``failed`` (the out-of-bounds measures) and ``kept``, without a shuffle.

    ``word_chars`` counts code points in words. Lines are split on line feeds and counted only if they contain a word;
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text. Stop words match in lowercase or capitalized form.

    Each row is evaluated independently on its full text, regardless of its id. Null text is treated as empty: all
    its counts are 0, so it can fail only count thresholds.
    """
    count_exprs = _count_exprs(stop_words)
    unknown_measures = {threshold.measure for threshold in thresholds} - {
        *count_exprs,
        *RATIOS,
    }
    if unknown_measures:
        raise ValueError(f"Unknown measures: {sorted(unknown_measures)}")
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in count_exprs.items()
    )
    lines_expr = f"filter(split(coalesce(text, ''), r'\\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    words_expr = f"regexp_extract_all(coalesce(text, ''), r'{WORD_PATTERN}', 0)"
    counts_struct = _let(
        "words", words_expr, _let("lines", lines_expr, f"named_struct({fields})")
    )
    failure_exprs = "".join(
        f", IF({rule.fails}, '{rule.measure}', NULL)" for rule in thresholds
    )

    # Use a generator so the counts are computed once per row, however often downstream filters reference them.
    passthrough = PassthroughColumns(docs, "text")
    counts_df = passthrough.rows.selectExpr("*", f"inline(array({counts_struct}))")
    evaluated_df = derive(
        counts_df, failed=f"array_compact(array(string(NULL){failure_exprs}))"
    )
    return passthrough.restore(
        derive(evaluated_df, kept="size(failed) = 0"), *count_exprs, "failed", "kept"
    )
