"""Filter out low-quality documents with a rule cascade that short-circuits at the first failed rule.

Each rule's cost and rejections are estimated on a sample, and the rules are ordered by rejections per unit cost.
The order only affects performance, never which documents are kept. Only built-in Spark functions are used, and
documents are never shuffled.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    isnull,
    java_method,
    length,
    lit,
    rand,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.columns import (
    WORD_PATTERN,
    index_range,
    let,
    text_or_empty,
    unique_column_name,
)

Rule = Callable[[Mapping[str, Column]], Column]

REPEAT_WINDOW = 3
_POSITION_BITS = 31


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts packed (hash, position) keys and compares text only on a hash match."""

    def pack_ngram(pos: Column) -> Column:
        digest = xxhash64(*(words[pos + offset] for offset in range(REPEAT_WINDOW)))
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(pos.cast("long"))

    def unpack_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            array_join(F.slice(words, pos + 1, REPEAT_WINDOW), " ").alias("text"),
            pos.alias("place"),
        )

    packed_keys = transform(index_range(size(words) - REPEAT_WINDOW + 1), pack_ngram)
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = transform(
        repeated["place"], lambda pos: sequence(pos, pos + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. ``key_fn`` must return the leading part of the sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, pos: Column) -> Column:
            return key_fn(value).isin(
                key_fn(get(sorted_values, pos - 1)), key_fn(get(sorted_values, pos + 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), keep_adjacent_duplicates)


# Counts computed from a text and its words. A word is a run of characters other than ASCII whitespace.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, words: size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _words_in_repeated_windows(words),
}

# Each rule is a predicate that is true for the documents it rejects.
RULES: dict[str, Rule] = {
    "too_short": lambda counts: counts["n_words"] < 50,
    "repeated_phrases": lambda counts: 100 * counts["n_repeat_words"]
    > 50 * counts["n_words"],
    "repeated_lines": lambda counts: 100 * counts["n_dup_lines"]
    > 50 * counts["n_lines"],
    "many_symbols": lambda counts: 100 * counts["n_symbols"] > 10 * counts["n_words"],
    "few_letters": lambda counts: 100 * counts["n_letterless_words"]
    > 20 * counts["n_words"],
    "shouting": lambda counts: 100 * counts["n_capitals"] > 50 * counts["word_chars"],
    "odd_word_length": lambda counts: let(
        counts["word_chars"],
        lambda chars: ~chars.between(3 * counts["n_words"], 12 * counts["n_words"]),
    ),
}


def measure(
    docs: DataFrame, names: Sequence[str] = tuple(MEASURES), text_column: str = "text"
) -> DataFrame:
    """Add the named :data:`MEASURES` of each full text as long columns. All are 0 for a null or empty text."""
    temp_col = unique_column_name(docs, "counts")
    struct = _evaluate_with_counts(
        text_column,
        (),
        lambda counts: F.struct(*(counts[name].alias(name) for name in names)),
    )
    return (
        docs.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: nanoseconds spent per rule, and the document count for each combination of failed rules."""

    costs: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by rejections per unit cost among the documents that pass all earlier rules.

        Rules that add no rejections come last, cheapest first. Ties keep their original order.
        """
        order: list[str] = []

        def score_rule(name: str) -> tuple[float, float]:
            passed = (
                (rules, count)
                for rules, count in self.rejections.items()
                if rules.isdisjoint(order)
            )
            return (
                sum(count for rules, count in passed if name in rules)
                / max(self.costs[name], 1),
                -self.costs[name],
            )

        while remaining := [name for name in self.costs if name not in order]:
            order.append(max(remaining, key=score_rule))
        return order


@dataclass(frozen=True)
class Cascade:
    """Quality ``rules`` in evaluation order. ``measured`` names the counts that already exist as columns.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null text is treated
    as empty, and a rule that evaluates to null does not reject the row.
    """

    rules: Mapping[str, Rule]
    text_column: str = "text"
    measured: Collection[str] = ()

    def profile(
        self, docs: DataFrame, sample_rows: int = 2000, seed: int = 0
    ) -> RuleProfile:
        """Evaluate every rule on about ``sample_rows`` rows, timing each evaluation on the executor."""
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

        def time_rules(counts: Mapping[str, Column]) -> Column:
            trials = (
                F.struct(
                    clock.alias("before"),
                    when(rule(counts), name).alias("rule"),
                    clock.alias("after"),
                )
                for name, rule in self.rules.items()
            )
            return array(*trials)

        # Unlike DataFrame.sample, a filter is pushed below the projections in ``docs``, so they skip unsampled rows.
        sample = docs.filter(rand(seed) < sample_rows / max(docs.count(), 1))
        trials = col("trials")
        durations = [
            F.sum(trials[i]["after"] - trials[i]["before"])
            for i in range(len(self.rules))
        ]
        outcomes = (
            sample.select(
                _evaluate_with_counts(
                    self.text_column, self.measured, time_rules
                ).alias("trials")
            )
            .groupBy(array_compact(trials["rule"]))
            .agg(F.count("*"), array(*durations))
            .collect()
        )
        return RuleProfile(
            {
                name: sum(times[i] for _, _, times in outcomes)
                for i, name in enumerate(self.rules)
            },
            {frozenset(rules): doc_count for rules, doc_count, _ in outcomes},
        )

    def ordered_for(self, docs: DataFrame, sample_rows: int = 2000) -> "Cascade":
        """Return a cascade with the same rules, reordered to reduce the evaluation cost on ``docs``."""
        order = self.profile(docs, sample_rows).best_order()
        return Cascade(
            {name: self.rules[name] for name in order}, self.text_column, self.measured
        )

    def rejected_by(self) -> Column:
        """Return the name of the first rule that rejects the row, or null. Later rules are not evaluated."""
        return _evaluate_with_counts(
            self.text_column,
            self.measured,
            lambda counts: coalesce(
                *(when(rule(counts), name) for name, rule in self.rules.items())
            ),
        )


def apply_quality_rules(
    docs: DataFrame, cascade: Cascade = Cascade(RULES)
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in evaluation order that the document fails."""
    evaluated = docs.withColumn("rejected_by", cascade.ordered_for(docs).rejected_by())
    return evaluated.withColumn("kept", isnull("rejected_by"))


def drop_rejected(docs: DataFrame, cascade: Cascade = Cascade(RULES)) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` marks as kept, unchanged."""
    return docs.filter(isnull(cascade.ordered_for(docs).rejected_by()))


def _evaluate_with_counts(
    text_column: str, measured: Collection[str], fn: Rule
) -> Column:
    """Apply ``fn`` to the counts of a text. The text is split once, and each count is computed only where used."""

    def get_counts(text: Column, words: Column) -> dict[str, Column]:
        computed = {
            name: count(text, words).cast("long")
            for name, count in MEASURES.items()
            if name not in measured
        }
        return computed | {name: col(name) for name in measured}

    return let(
        text_or_empty(text_column),
        lambda text: let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: fn(get_counts(text, words)),
        ),
    )
