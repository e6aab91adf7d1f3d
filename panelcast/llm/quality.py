"""Heuristic quality rules: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.rows import annotate, let, text_or_empty
from panelcast.llm.words import WORD_PATTERN, split_words

SYMBOL = r"[#*$%&|<>]"
_WORD_WITHOUT_LETTER = r"(?<!\S)[^\s\p{L}]++(?!\S)"

# The most common function words in each language.
STOP_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist nicht ein eine",
    "en": "the of and to a in is that it for was on are as with be this have by from",
    "es": "de la que el en y a los se del las un por con no una para es",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au",
}


@dataclass(frozen=True)
class QualityRule:
    """A document passes if its ``signal`` is within the inclusive bounds ``least`` and ``most``."""

    name: str
    signal: str
    least: float | None = None
    most: float | None = None

    def broken(self, signals: Column) -> Column:
        value = signals[self.signal]
        return (value < F.lit(self.least)) | (value > F.lit(self.most))


RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "repeat_word_ratio", most=0.5),
    QualityRule("too_long", "n_words", most=100_000),
    QualityRule("odd_word_length", "mean_word_length", least=3, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("few_words_with_letters", "letter_word_ratio", least=0.7),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)

COUNT_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_letter_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIO_SIGNALS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Evaluate quality rules, adding ``signals``, ``failed_rules`` and ``kept`` to every row.

    ``signals`` is a struct of ``COUNT_SIGNALS`` and ``RATIO_SIGNALS``, any of which a rule can
    check. Bounds are inclusive. Lines are split on line feeds and counted if they contain a word.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    ``stop_words`` defaults to all of ``STOP_WORDS`` and is matched in lower, title and upper case.

    Null text is treated as empty, with all counts and ratios 0. Texts are never truncated. Rows
    are evaluated independently, so duplicates get the same result and empty input gives empty
    output. The three new columns overwrite existing columns of the same name.
    """
    if unknown := {rule.signal for rule in rules} - {*COUNT_SIGNALS, *RATIO_SIGNALS}:
        raise ValueError(f"Unknown signals: {sorted(unknown)}")
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()

    def evaluate_rules(signals: Column) -> Column:
        names = F.array(*(F.when(rule.broken(signals), rule.name) for rule in rules))
        failed = F.filter(names.cast("array<string>"), lambda name: name.isNotNull())
        return F.struct(signals.alias("signals"), failed.alias("failed"))

    variants = {
        case(word) for word in stop_words for case in (str.lower, str.title, str.upper)
    }
    counts = _compute_counts(text_or_empty(text_column), sorted(variants))
    return annotate(
        docs,
        let(let(counts, _with_ratios), evaluate_rules),
        lambda result: {
            "signals": result["signals"],
            "failed_rules": result["failed"],
            "kept": F.size(result["failed"]) == 0,
        },
    )


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts[0], parts[1]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_letter_words": F.size(words)
            - F.regexp_count(text, F.lit(_WORD_WITHOUT_LETTER)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matches(lines, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matches(lines, r"[.…](?<=\.\.\.|…)\s*+$"),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_SIGNALS)
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.array(split_words(text), lines), build_counts)


def _count_matches(texts: Column, pattern: str) -> Column:
    return F.size(F.filter(texts, lambda text: text.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, using sorting to run in O(n log n).

    All trigrams are first sorted as longs, with the hash in the high bits and the position in the
    low bits. Only the few with a duplicate hash are then sorted as strings, which is much slower.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def encode(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def decode(code: Column) -> Column:
        pos = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("place")
        )

    heads = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _find_duplicates(
        F.transform(heads, encode), lambda code: F.shiftright(code, 32)
    )
    starts = _find_duplicates(F.transform(candidates, decode), lambda x: x["phrase"])[
        "place"
    ]
    positions = F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. Values must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), filter_adjacent_duplicates)


def _with_ratios(counts: Column) -> Column:
    ratios = (
        F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        ).alias(name)
        for name, (numerator, denominator) in RATIO_SIGNALS.items()
    )
    return F.struct(*(counts[name].alias(name) for name in COUNT_SIGNALS), *ratios)
