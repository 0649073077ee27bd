"""Interpretable document-level text counts and ratios, computed with Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.rows import WORD, text_or_empty

WINDOW_WORDS = 8

# Character patterns to count, keyed by output column. None may match a space or a-z, which are stripped first.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": "!",
}

# Each ratio's numerator and denominator.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col``, the counts named in ``RATIOS`` and the ratios (0 if undefined) for each row.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in
    the text. Null text is treated as empty.
    """
    words, lines = F.col("words"), F.col("lines")
    tokenized_df = docs.select(passthrough_col, text_or_empty()).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
            "uncommon": F.regexp_replace("text", "[a-z ]+", ""),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_words_in_repeated_windows(F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count("uncommon", F.lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    all_counts = F.array(
        F.struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))
    )
    # Emit the counts through a generator to block predicate pushdown, which would recompute them in the filter.
    counts_df = (
        _with_window_hashes(tokenized_df)
        .withColumn("counts", all_counts)
        .select(tokenized_df.columns[0], F.inline_outer("counts"))
    )
    ratios = {
        name: F.zeroifnull(F.try_divide(*operands)) for name, operands in RATIOS.items()
    }
    return counts_df.withColumns(ratios)


def _with_window_hashes(tokenized_df: DataFrame) -> DataFrame:
    """Add a 64-bit hash of each eight-word sliding window by hashing pairs of words, then 2-grams, then 4-grams."""
    df = tokenized_df.withColumn("windows", F.col("words"))
    windows = F.col("windows")
    width = 1
    while width < WINDOW_WORDS:
        n_windows = F.greatest(F.size(windows) - width, F.lit(0))
        halves = F.slice(windows, 1, n_windows), F.slice(windows, 1 + width, n_windows)
        df = df.withColumn(
            "windows", F.zip_with(*halves, lambda a, b: F.xxhash64(a, b))
        )
        width = 2 * width
    return df


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Duplicates are found by sorting, in O(n log n). Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        _evaluate_once(
            _evaluate_once(F.sort_array(indexed), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so it is not re-evaluated for each element."""
    return F.transform(F.array(value), func)[0]
