"""Quality rules: a table of thresholds on length, symbol, stop-word and line ratios.

The table is compiled into one projection of built-in functions, so evaluation needs neither a
shuffle nor a Python worker. Most default bounds come from Rae et al. (2021).
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.predicates import any_of
from segmentry.functions.sql_text import quote
from segmentry.llm.rows import AliasedFrame
from segmentry.llm.texts import WORD

WINDOW_WORDS = 3

# Capped because every threshold adds to the size of the query plan.
MAX_THRESHOLDS = 1_000

# Counts computed per text. Lines are split on line feeds, and lines without a word are ignored.
QUALITY_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines that equal an earlier one",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_letters": "letters and combining marks",
    "n_capitals": "upper-case letters",
    "n_stop_words": "stop words, in lower or upper case or capitalised",
    "n_lines": "lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "that",
    "for",
    "it",
    "was",
    "on",
    "with",
    "be",
    "as",
    "der",
    "die",
    "und",
    "den",
    "von",
    "zu",
    "das",
    "mit",
    "sich",
    "auf",
    "für",
    "ist",
    "nicht",
    "de",
    "la",
    "le",
    "et",
    "les",
    "des",
    "en",
    "un",
    "du",
    "une",
    "que",
    "est",
    "pour",
    "qui",
    "el",
    "y",
    "los",
    "se",
    "del",
    "las",
    "por",
    "con",
    "no",
    "una",
    "su",
    "para",
    "es",
    "al",
)


class Threshold(NamedTuple):
    """Inclusive bounds on one of the ``QUALITY_METRICS``, or on its ratio to the metric ``per``.

    ``applies_to`` is an optional SQL predicate on the input columns. The rule applies only where it
    is true, so one table can define different bounds for each language or source.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    applies_to: str | None = None


THRESHOLDS = (
    Threshold("length", "n_words", at_least=50),
    Threshold("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("letters", "n_letters", "word_chars", at_least=0.7),
    Threshold("capitals", "n_capitals", "n_letters", at_most=0.3),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.05),
    Threshold("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def read_thresholds(table: DataFrame) -> list[Threshold]:
    """Load thresholds, sorted by name, from a table whose columns match ``Threshold`` fields."""
    rows = table.take(MAX_THRESHOLDS + 1)
    if len(rows) > MAX_THRESHOLDS:
        raise ValueError(f"A threshold table has at most {MAX_THRESHOLDS} rows")
    return sorted(
        (Threshold(**row.asDict()) for row in rows), key=lambda rule: rule.name
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each full text's ``QUALITY_METRICS``, ``failed_rules`` (in rule order) and ``kept`` flag.

    Ratios are compared using integer arithmetic, so a value equal to a bound passes and 0/0 fails
    no rule. All metrics are 0 for a null or empty text. A text of n words takes O(n log n) time.
    Duplicate rows get identical results, and empty input produces empty output. Other columns pass
    through, including nulls, unless a result column of the same name replaces them.
    """
    evaluated = _apply_quality_rules(docs, thresholds, stop_words)
    return AliasedFrame(docs).restore(
        evaluated, [*QUALITY_METRICS, "failed_rules", "kept"]
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all input columns unchanged."""
    return AliasedFrame(docs).restore(
        _apply_quality_rules(docs, thresholds, stop_words).filter("kept")
    )


def summarise_rule_failures(evaluated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``evaluate_quality`` by group and ``rule``, for tuning thresholds.

    ``n_docs`` and ``n_words`` cover the documents that fail the rule, and ``n_docs_alone`` and
    ``n_words_alone`` those that fail only that rule. Passing documents are reported under a null
    rule. Null grouping keys form their own group, duplicate rows each count, and rules with no
    failures are omitted. Only partial aggregates are shuffled.
    """
    failures = evaluated.selectExpr(
        *map(quote, by),
        "explode_outer(failed_rules) AS _rule",
        "n_words AS _words",
        "size(failed_rules) <= 1 AS _is_alone",
    )
    return failures.groupBy(*map(quote, by), F.col("_rule").alias("rule")).agg(
        F.expr("count(*) AS n_docs"),
        F.expr("sum(_words) AS n_words"),
        F.expr("count_if(_is_alone) AS n_docs_alone"),
        F.expr("sum(IF(_is_alone, _words, 0)) AS n_words_alone"),
    )


def _apply_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> DataFrame:
    """Return the ``AliasedFrame`` rows of ``docs`` with the ``evaluate_quality`` columns added."""
    aliased = AliasedFrame(docs)
    scopes = {
        f"_applies{i}": rule.applies_to or "true" for i, rule in enumerate(thresholds)
    }
    scoped = docs.selectExpr("*", *scopes.values()).toDF(*aliased.rows.columns, *scopes)
    # Use a generator: Spark would copy a projected expression into every rule and later filter.
    with_metrics = scoped.select(
        "*", F.inline(F.array(_compute_metrics(aliased["text"], stop_words)))
    )
    violations = [
        F.when(F.col(scope) & _violates_threshold(rule), rule.name)
        for scope, rule in zip(scopes, thresholds, strict=True)
    ]
    failed_rules = F.array_distinct(
        F.array_compact(F.array(*violations).cast("array<string>"))
    )
    return with_metrics.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _violates_threshold(threshold: Threshold) -> Column:
    if unknown := {threshold.count, threshold.per} - {*QUALITY_METRICS, None}:
        raise ValueError(
            f"Rule {threshold.name} names unknown counts: {sorted(unknown)}"
        )
    metric = F.col(threshold.count)
    divisor = F.col(threshold.per) if threshold.per else F.lit(1)

    def excess_over(bound: float) -> Column:
        fraction = Fraction(bound).limit_denominator(1_000_000)
        return metric * fraction.denominator - divisor * fraction.numerator

    too_low = (
        [] if threshold.at_least is None else [excess_over(threshold.at_least) < 0]
    )
    too_high = [] if threshold.at_most is None else [excess_over(threshold.at_most) > 0]
    return any_of(too_low + too_high)


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    """Build a struct of ``QUALITY_METRICS``, splitting the text into words and lines only once."""
    text = F.coalesce(text, F.lit(""))
    # Listing the case variants is much cheaper than lowercasing every word.
    case_variants = [
        to_case(w)
        for w in stop_words
        for to_case in (str.lower, str.capitalize, str.upper)
    ]

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        residual_chars = parts["unusual"]

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(residual_chars, f"[^{char_class}]+", ""))

        word_chars = F.length(F.concat_ws("", words))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars
            - F.length(residual_chars)
            + count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[metrics[name].cast("bigint").alias(name) for name in QUALITY_METRICS]
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return _let(parts, build_metrics)


def _starts_with_bullet(line: Column) -> Column:
    return line.rlike(r"\A\s*[-*•‣◦]")


def _ends_in_ellipsis(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\x0b\x0c\r")), -3, 3).rlike(
        r"(\.\.\.|…)\z"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    N-grams are first sorted as integers, with the hash in the high bits and the start offset in the
    low bits. Only those that share a hash are materialised as strings and sorted again, so hash
    collisions do not affect the result.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32).bitwiseOR(
            start
        )

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), encode_ngram
    )
    candidates = _items_with_duplicate_key(codes, lambda code: F.shiftright(code, 32))
    duplicates = _items_with_duplicate_key(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    total = _let(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, total).otherwise(0)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. The key must be their leading sort key."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        def has_equal_neighbour(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_equal_neighbour)

    return _let(F.sort_array(items), filter_to_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
