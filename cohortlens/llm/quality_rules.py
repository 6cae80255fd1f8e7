"""Quality rules: fixed thresholds, followed by outlier detection per language and source.

Uses only built-in DataFrame functions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import sql
from cohortlens.llm.corpus import ASCII_WHITESPACE
from cohortlens.llm.robust_covariance import chi_square_quantile, with_robust_distances
from cohortlens.operators.frames import checkpoint_dataframe

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Log and square-root transforms stabilise the variance of sizes and ratios. Each statistic has a
# standard deviation floor: the variation tolerated even in a source whose documents never vary.
_STATISTICS = {
    "log_words": ("ln(n_words)", 0.3),
    "log_word_length": ("ln(word_chars / n_words)", 0.06),
    "root_symbol_share": ("sqrt(n_symbols / word_chars)", 0.04),
    "root_capital_share": ("sqrt(n_capitals / word_chars)", 0.06),
    "root_dup_line_share": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "root_repeat_share": ("sqrt(n_repeat_words / n_words)", 0.2),
}


def apply_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
    min_group: int = 100,
) -> DataFrame:
    """Return doc_id, the ``COUNT_COLUMNS``, base_failed, kept and distance for each input row.

    A text fails the base rules if it has under 20 words (including null and empty texts) or if over
    30% of its words are in repeated 8-grams. Any other text is kept unless its squared Mahalanobis
    distance from the robust estimate for its group exceeds the chi-square quantile at
    ``confidence``. Groups with fewer than ``min_group`` such texts are pooled; if the whole table
    has fewer, distances are null and there are no outliers. Null keys in ``group_cols`` form their
    own group, duplicate rows are counted separately, other columns are ignored, and empty input
    returns no rows.
    """
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    counts_df = compute_text_counts(docs, ["doc_id", *group_cols]).withColumn(
        "base_failed", F.expr(failed_expr)
    )
    stat_exprs = (
        f"if(base_failed, NULL, {expr}) AS {name}"
        for name, (expr, _) in _STATISTICS.items()
    )
    stats_df = checkpoint_dataframe(counts_df).selectExpr("*", *stat_exprs)
    stddev_floors = {name: floor for name, (_, floor) in _STATISTICS.items()}
    distances_df = with_robust_distances(
        stats_df, stddev_floors, group_cols, "NOT base_failed", min_rows=min_group
    )
    max_distance = sql.double(chi_square_quantile(confidence, len(stddev_floors)))
    kept_expr = f"NOT base_failed AND coalesce(distance <= {max_distance}, true)"
    return distances_df.selectExpr(
        "doc_id", *COUNT_COLUMNS, "base_failed", f"{kept_expr} AS kept", "distance"
    )


def compute_text_counts(docs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return ``passthrough_cols``, the ``COUNT_COLUMNS``, n_lines and n_capitals per full text.

    Words are delimited by ASCII whitespace. A line is counted if it contains a word, and is a
    duplicate if it equals an earlier line. Repeat words are those covered by an 8-gram that occurs
    at least twice in the text.
    """
    word_pattern = sql.text(f"[^{ASCII_WHITESPACE}]+")
    texts_df = docs.selectExpr(*passthrough_cols, "coalesce(text, '') AS text")
    tokenized_df = _with_array_column(
        texts_df, "words", f"regexp_extract_all(text, {word_pattern}, 0)"
    )
    tokenized_df = _with_array_column(
        tokenized_df,
        "lines",
        rf"filter(split(text, '\n'), line -> line RLIKE {word_pattern})",
    )
    return _with_repeat_starts(tokenized_df).selectExpr(
        *passthrough_cols,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint(regexp_count(text, {sql.text('[#*$%&|<>]')})) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"""aggregate(transform(starts, (at, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - at)),
                      0L, (total, covered) -> total + covered) AS n_repeat_words""",
        "bigint(size(lines)) AS n_lines",
        rf"bigint(regexp_count(text, {sql.text(r'\p{Lu}')})) AS n_capitals",
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``, the ascending positions of repeated n-grams, which sorting makes adjacent."""
    ngrams_expr = f"""if(size(words) <= {REPEAT_WINDOW}, array(), transform(
        sequence(1, size(words) - {REPEAT_WINDOW - 1}),
        at -> concat_ws(' ', slice(words, at, {REPEAT_WINDOW}))))"""
    sorted_expr = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (phrase, at) -> struct(hash(phrase) AS code, phrase, at))))"""
    starts_expr = """sort_array(filter(ordered, (own, i) ->
        own.phrase = get(ordered, i - 1).phrase OR own.phrase = get(ordered, i + 1).phrase).at)"""
    for name, expression in (
        ("windows", ngrams_expr),
        ("ordered", sorted_expr),
        ("starts", starts_expr),
    ):
        df = _with_array_column(df, name, expression)
    return df


def _with_array_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    return df.withColumn(name, F.expr(sql.evaluate_once(expression)))
