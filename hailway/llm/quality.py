"""Document quality rules, evaluated as a short-circuit cascade using only DataFrame functions.

A document is rejected by the first rule it fails, and later rules are skipped. Rule order affects the cost but not
the outcome, so it is tuned on a sample: each rule is timed, and the rules are then ordered greedily by how many of
the remaining documents they reject per second.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.llm.frames import WORD_PATTERN, let, text_or_empty, store, words

Measure = Callable[[str], Column]

_SYMBOLS = "[#*$%&|<>]"
_CLOCK_RESOLUTION_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``fails`` takes a by-name lookup of ``MEASURES`` and returns the rejection condition."""

    name: str
    fails: Callable[[Measure], Column]


@dataclass(frozen=True)
class Profile:
    """Sample statistics: each rule's runtime in seconds, and the document count for each exact set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as longs, with the hash in the high bits and
    the start index in the low bits; only the few with a duplicate hash are then sorted and compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    encoded = F.transform(F.sequence(F.lit(0), F.size(all_words) - 3), encode_trigram)
    candidates = _find_duplicate_items(encoded, lambda packed: F.shiftright(packed, 32))
    duplicates = _find_duplicate_items(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )
    word_indices = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
    )
    return F.when(
        F.size(all_words) > 3, F.size(F.array_distinct(word_indices))
    ).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items that share their ``key`` with another item. Items must sort primarily by that key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_items) - 1)
        match_indices = F.filter(
            indices, lambda i: key(sorted_items[i]) == key(sorted_items[i - 1])
        )
        dup_indices = let(
            match_indices,
            lambda matches: F.array_union(
                matches, F.transform(matches, lambda i: i - 1)
            ),
        )
        return F.when(
            F.size(sorted_items) > 1,
            F.transform(dup_indices, lambda i: sorted_items[i]),
        ).otherwise(F.array())

    return let(F.sort_array(items), find_adjacent_duplicates)


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, all_words: F.size(all_words),
    "word_chars": lambda text, all_words: F.length(F.concat_ws("", all_words)),
    "n_symbols": lambda text, all_words: F.regexp_count(text, F.lit(_SYMBOLS)),
    "n_capitals": lambda text, all_words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, all_words: F.regexp_count(
        text, F.lit(r"(?:^|\s)[^\s\p{L}]++(?!\S)")
    ),
    "n_lines": lambda text, all_words: F.regexp_count(text, F.lit(r"\S[^\n]*")),
    "n_dup_lines": lambda text, all_words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, all_words: _count_repeated_trigram_words(all_words),
}

TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 50)
REPETITIVE = Rule(
    "repetitive", lambda measure: 2 * measure("n_repeat_words") > measure("n_words")
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda measure: 10 * measure("n_symbols") > measure("n_words")),
    Rule("shouting", lambda measure: 2 * measure("n_capitals") > measure("word_chars")),
    Rule(
        "few_letters",
        lambda measure: 10 * measure("n_letterless_words") > 3 * measure("n_words"),
    ),
    Rule(
        "repeated_lines",
        lambda measure: 2 * measure("n_dup_lines") > measure("n_lines"),
    ),
    Rule(
        "odd_word_length",
        lambda measure: ~measure("word_chars").between(
            2 * measure("n_words"), 15 * measure("n_words")
        ),
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to documents with a ``text`` column.

    Rule order is tuned on at most ``sample_size`` documents, then every document is evaluated in full. ``kept``
    doesn't depend on that order; ``rejected_by`` does, since it names the first rule that failed. Reported measures
    are computed for every document, and other measures only when the cascade reaches a rule that needs them.

    Null text is treated as empty and is therefore too short. A rule that evaluates to null passes. Rows are evaluated
    independently, including duplicates. Other columns pass through unless overwritten by a new column of the same
    name. Empty input produces empty output.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_size))
    text = text_or_empty("text")

    def evaluate_document(all_words: Column) -> Column:
        def apply_rules(precomputed: Column) -> Column:
            measure = _make_measure_lookup(
                text, all_words, {name: precomputed[name] for name in report}
            )
            failures = [
                F.when(rule.fails(measure), rule.name) for rule in ordered_rules
            ]
            return precomputed.withField(
                "rejected_by", F.coalesce(*failures, F.lit(None).cast("string"))
            )

        return let(
            F.struct(
                *[
                    _make_measure_lookup(text, all_words)(name).alias(name)
                    for name in report
                ]
            ),
            apply_rules,
        )

    # Use a generator so the result is computed once; a projection would be inlined into any downstream filter.
    evaluated = docs.select(
        F.struct("*").alias("row"),
        F.inline(F.transform(F.array(words(text)), evaluate_document)),
    )
    row = F.col("row")
    for name in (*report, "rejected_by"):
        row = row.withField(name, F.col(name))
    return evaluated.select(
        row.withField("kept", F.isnull("rejected_by")).alias("row")
    ).select("row.*")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", F.struct("*").alias("original")),
        rules,
        sample_size=sample_size,
    )
    return evaluated.filter("kept").select("original.*")


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_size: int) -> Profile:
    """Measure each rule's runtime and failures on a random sample of at most ``sample_size`` documents."""
    text = text_or_empty("text")
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sampled_texts = (
        docs.select(text.alias("text"))
        .sample(fraction, seed=0)
        .repartition(1)
        .limit(sample_size)
    )
    sample = store(sampled_texts.withColumn("words", words(text)))
    measure = _make_measure_lookup(F.col("text"), F.col("words"))

    def benchmark(condition: Column) -> float:
        writer = sample.select(condition).write.format("noop").mode("overwrite")
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    # This pass also warms up the JVM, so the rules are compiled before they are timed.
    failed_rules = F.array_compact(
        F.array(*[F.when(rule.fails(measure), rule.name) for rule in rules])
    )
    failures = {
        frozenset(names): count
        for names, count in sample.groupBy(failed_rules).count().collect()
    }
    scan_seconds = benchmark(F.octet_length("text") < F.size("words"))
    return Profile(
        {
            rule.name: max(benchmark(rule.fails(measure)) - scan_seconds, 0.0)
            for rule in rules
        },
        failures,
    )


def order_rules(rules: Sequence[Rule], profile: Profile) -> list[Rule]:
    """Order rules by descending rejections per second, scoring each on the documents that pass the earlier rules."""
    remaining_rules, remaining_failures, ordered_rules = (
        list(rules),
        dict(profile.failures),
        [],
    )

    def score_rule(rule: Rule) -> float:
        n_rejected = sum(
            count for names, count in remaining_failures.items() if rule.name in names
        )
        # A pseudocount of 0.5 keeps rules with no rejections in the sample ordered by cost.
        return (n_rejected + 0.5) / (
            profile.seconds[rule.name] + _CLOCK_RESOLUTION_SECONDS
        )

    while remaining_rules:
        best_rule = max(remaining_rules, key=score_rule)
        remaining_rules.remove(best_rule)
        ordered_rules.append(best_rule)
        remaining_failures = {
            names: count
            for names, count in remaining_failures.items()
            if best_rule.name not in names
        }
    return ordered_rules


def _make_measure_lookup(
    text: Column, all_words: Column, precomputed: Mapping[str, Column] | None = None
) -> Measure:
    return lambda name: (
        precomputed[name]
        if name in (precomputed or {})
        else MEASURES[name](text, all_words).cast("long")
    )
