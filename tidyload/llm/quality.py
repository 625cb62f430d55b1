"""Rules that reject texts which are not prose, run as a cascade that stops at the first failure.

Every rule is first timed on a sample, and the cascade then takes them by how many of the remaining
texts they reject per unit of time. The order changes the cost of a run, never which rows are kept.
The kinds of rule are those of Rae et al., "Scaling Language Models" (2021), without the ones that
need an English word list.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    get,
    isnull,
    least,
    lit,
    reflect,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidyload.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    restore_columns,
    stash_columns,
    split_words,
)
from tidyload.operators.frames import add_pushdown_barrier

_REPEAT_WINDOW = 5

# A function of a text and its words. Its name is that of the column in which it is reported.
Metric = Callable[[Column, Column], Column]


def word_chars(text: Column, words: Column) -> Column:
    """The code points inside words."""
    return F.length(array_join(words, "")).cast("long")


def n_symbols(text: Column, words: Column) -> Column:
    """The characters that mark up or decorate text."""
    return _count_chars(text, "[#*$%&|<>]")


def n_dup_lines(text: Column, words: Column) -> Column:
    """The lines that have a word and equal an earlier line."""
    return let(_split_nonblank_lines(text), _n_repeats).cast("long")


def dup_line_share(text: Column, words: Column) -> Column:
    """``n_dup_lines`` as a share of the lines that have a word."""
    return let(
        _split_nonblank_lines(text),
        lambda lines: try_divide(_n_repeats(lines), size(lines)),
    )


def capital_share(text: Column, words: Column) -> Column:
    """The share of capital letters among the code points inside words."""
    return try_divide(_count_chars(text, r"\p{Lu}"), word_chars(text, words))


def letter_share(text: Column, words: Column) -> Column:
    """The share of letters and their marks among the code points inside words."""
    others = _count_chars(text, r"[^\p{L}\p{M}\x20\x09-\x0D]")
    return 1 - try_divide(others, word_chars(text, words))


def n_repeat_words(text: Column, words: Column) -> Column:
    """The words inside windows of five that occur twice or more, the first time included."""

    def count(windows: Column) -> Column:
        numbered = arrays_zip(
            windows.alias("window"), sequence(lit(1), size(windows)).alias("start")
        )
        starts = let(sort_array(numbered), _starts_of_repeats)
        return when(_n_repeats(windows) > 0, let(starts, _n_covered)).otherwise(0)

    has_two_windows = size(words) > _REPEAT_WINDOW
    return (
        when(has_two_windows, let(let(words, _windows), count))
        .otherwise(0)
        .cast("long")
    )


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the value of ``measure`` and the number of words. A null lets a text by."""

    name: str
    measure: Metric
    rejects: Callable[[Column, Column], Column]


def n_words(text: Column, words: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return size(words).cast("long")


TOO_SHORT = Rule("too_short", n_words, lambda count, _: count < 10)
REPETITIVE = Rule(
    "repetitive", n_repeat_words, lambda repeated, total: 5 * repeated > total
)
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        word_chars,
        lambda chars, total: ~chars.between(2 * total, 20 * total),
    ),
    Rule("many_symbols", n_symbols, lambda symbols, total: 10 * symbols > total),
    Rule("repeated_lines", dup_line_share, lambda share, _: share >= 0.5),
    Rule("mostly_capitals", capital_share, lambda share, _: share > 0.5),
    Rule("few_letters", letter_share, lambda share, _: share < 0.4),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[Metric] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add to ``docs`` the measures in ``report``, the rule a row is ``rejected_by``, and ``kept``.

    Reported measures are taken of every ``text``, the others only until a rule rejects it. About
    ``sample_rows`` rows decide the order of the rules, and so which of several failed rules is
    named; with 0 they run as listed. A null text is empty, which ``PROSE_RULES`` reject. Each row
    is judged alone, however long, and columns with these names are replaced.
    """
    text, words = col("text"), col("words")
    reported = {measure.__name__: measure(text, words) for measure in report}

    def measured(rows: DataFrame) -> DataFrame:
        split = stash_columns(
            rows, text=null_to_empty("text"), words=split_words("text")
        )
        return add_pushdown_barrier(split.withColumns(reported), ["words", *reported])

    def fails(rule: Rule) -> Column:
        is_known = rule.measure in report
        value = col(rule.measure.__name__) if is_known else rule.measure(text, words)
        return let(value, lambda bound: rule.rejects(bound, n_words(text, words)))

    tests = {rule.name: fails(rule) for rule in rules}
    order = list(tests)
    if sample_rows and len(tests) > 1:
        sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        order = order_rules_by_efficiency(*_profile_rules(measured(sample), tests))
    rejected_by = when(lit(False), "")
    for name in order:
        rejected_by = rejected_by.when(tests[name], name)
    judged = measured(docs).withColumn("rejected_by", rejected_by).drop("text", "words")
    judged = add_pushdown_barrier(judged, ["rejected_by"]).withColumn(
        "kept", isnull("rejected_by")
    )
    return restore_columns(judged, docs, *reported, "rejected_by", "kept")


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Keep the rows that ``judge_quality`` keeps, with their columns unchanged."""
    judged = judge_quality(docs.select("text", struct("*").alias("row")), rules)
    return judged.filter("kept").select("row.*")


def order_rules_by_efficiency(
    costs: Mapping[str, float], failures: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules by new rejections per cost, given how many rows fail each set of them."""
    order, waiting = [], sorted(costs, key=costs.get)
    while waiting:
        rejections = Counter()
        for failed, n_rows in failures.items():
            if failed.isdisjoint(order):
                rejections.update(dict.fromkeys(failed, n_rows))
        order.append(max(waiting, key=lambda name: rejections[name] / costs[name]))
        waiting.remove(order[-1])
    return order


def _profile_rules(
    sample: DataFrame, tests: Mapping[str, Column]
) -> tuple[dict[str, float], dict[frozenset[str], int]]:
    """Run every test on every row, and read the executor's clock between them."""
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    steps = [
        struct(when(test, name).alias("failed"), clock.alias("clock"))
        for name, test in [("", lit(False)), *tests.items()]
    ]
    timed = add_pushdown_barrier(sample.select(array(steps).alias("steps")), ["steps"])
    readings = [col("steps")[step]["clock"] for step in range(len(steps))]
    outcomes = (
        timed.groupBy(array_compact("steps.failed").alias("failed"))
        .agg(
            F.count("*").alias("n_rows"),
            array([F.sum(b - a) for a, b in itertools.pairwise(readings)]).alias(
                "times"
            ),
        )
        .collect()
    )
    costs = {
        name: 1 + sum(row.times[at] for row in outcomes)
        for at, name in enumerate(tests)
    }
    return costs, {frozenset(row.failed): row.n_rows for row in outcomes}


def _count_chars(text: Column, character_class: str) -> Column:
    without = regexp_replace(text, f"{character_class}+", "")
    return (F.length(text) - F.length(without)).cast("long")


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _n_repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _windows(words: Column) -> Column:
    """A 64-bit hash of each window of five words, built up from those of two and of four."""

    def joined(heads: Column, tails: Column, distance: int) -> Column:
        length = size(tails) - distance
        aligned = F.slice(heads, 1, length), F.slice(tails, distance + 1, length)
        return zip_with(*aligned, lambda head, tail: xxhash64(head, tail))

    return let(
        joined(words, words, 1), lambda twos: joined(joined(twos, twos, 2), words, 4)
    )


def _starts_of_repeats(ordered: Column) -> Column:
    def equals_neighbour(entry: Column, at: Column) -> Column:
        before = get(ordered, at - 1)
        after = get(ordered, at + 1)
        return (entry["window"] == before["window"]) | (
            entry["window"] == after["window"]
        )

    return sort_array(F.filter(ordered, equals_neighbour)["start"])


def _n_covered(starts: Column) -> Column:
    """The words under windows at these ascending ``starts``, each counted once."""
    gaps = transform(
        starts,
        lambda start, at: least(get(starts, at + 1) - start, lit(_REPEAT_WINDOW)),
    )
    return aggregate(gaps, lit(0), lambda total, gap: total + gap)
