"""Format conversations as training windows that fit a token budget, with a loss mask.

Window boundaries are chosen from prefix sums of token counts and always fall between turns. Every
window starts with the conversation's system turn, followed by a limited overlap of earlier turns.
Assistant text contributes to the loss only in the first window that contains it.

A task holds at most one section, sized at 16 times the budget. Longer conversations are first split
into sections using distributed prefix sums, and each section gets copies of the turns it repeats.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tidyload.llm.columns import let, null_to_empty
from tidyload.operators.frames import add_pushdown_barrier
from tidyload.operators.lookup import Lookup
from tidyload.operators.ordering import add_running_total

# Token overhead per turn: three markers and a role.
MARKUP_TOKENS = 4

_BYTES_PER_TOKEN = 4
_BUDGETS_PER_SECTION = 16
_SORT_KEY_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    Roles and texts are escaped by inserting a backslash after the first character of each marker
    and ``reserved`` string, and after each backslash. This prevents turn injection and is lossless.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two or more characters, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never occur in escaped text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        controls = ["\\", *self.controls]
        first_characters = "".join(_escape_regex(control[0]) for control in controls)
        pattern = (
            f"(?s)(?=[{first_characters}])(?={'|'.join(map(_escape_regex, controls))})."
        )
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with ``role`` and ``text``."""

        def to_turn_struct(parts: Column) -> Column:
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        turns = F.filter(
            split(formatted, _escape_regex(self.turn_start)), lambda _, i: i > 0
        )
        inner_markers = (
            f"{_escape_regex(self.text_start)}|{_escape_regex(self.turn_end)}"
        )
        return transform(
            turns, lambda turn: let(split(turn, inner_markers), to_turn_struct)
        )


def format_chats(
    conversations: DataFrame,
    budget: int = 1024,
    max_overlap: int = 256,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    A window has at most ``budget`` tokens, of which at most ``max_overlap`` repeat earlier turns,
    and a question stays with its answer if both fit. ``tokens`` is the token count of a row's text,
    for example from ``count_tokens``; the default estimate is one token per four bytes.

    The result has ``conv_id``; ``section`` and ``window``, which order its windows; ``text``;
    ``loss_spans``, each a ``start`` and an exclusive ``end`` in code points; ``n_tokens``;
    ``n_repeated_turns``, the number of leading turns seen in an earlier window; and
    ``is_only_section``, true if the conversation has one section, so its windows share a partition.

    Turns are never truncated or dropped: an oversized turn gets its own window, with ``n_tokens``
    above the budget, and a system turn that fills the budget is not repeated. Null roles and texts
    are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns.
    Other columns are ignored.
    """
    if not 0 <= max_overlap < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    tokens = ceil(octet_length("text") / _BYTES_PER_TOKEN) if tokens is None else tokens
    turns = conversations.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (greatest(tokens.cast("long"), lit(0)) + MARKUP_TOKENS).alias("tokens"),
    )
    sections = _aggregate_sections(
        _assign_sections(turns, budget, max_overlap), budget, template
    )
    spans = _choose_spans(col("turns"), budget, max_overlap)
    is_only_section = (col("section") == 0) & col("closes")
    with_spans = sections.withColumns(
        {"spans": spans, "is_only_section": is_only_section}
    )
    windows = add_pushdown_barrier(
        with_spans, ["turns", "spans", "is_only_section"]
    ).select(
        "conv_id",
        "section",
        "is_only_section",
        posexplode(_get_window_turns(col("turns"), col("spans"))).alias(
            "window", "turns"
        ),
    )
    return _render_windows(windows, template)


def _assign_sections(turns: DataFrame, budget: int, max_overlap: int) -> DataFrame:
    """Assign each turn a ``section``, adding ``is_carried`` copies for later sections that need it.

    ``offset`` is the number of preceding tokens in a multi-section conversation, and 0 otherwise.
    The last section is identified by a turn with ``closes`` set.
    """
    section_size = _BUDGETS_PER_SECTION * budget
    totals = turns.groupBy("conv_id").agg(F.sum("tokens").alias("total"))
    long_convs = Lookup(
        totals.filter(col("total") > section_size), ["conv_id"], n_long=count("*")
    )
    zero = lit(0).cast("long")
    single_section = long_convs.join(turns, "left_anti").withColumns(
        {"offset": zero, "section": zero, "is_carried": lit(False), "closes": lit(True)}
    )
    if not long_convs.measures["n_long"]:
        return single_section

    sort_keys = [asc_nulls_last("turn"), "role", left("text", lit(_SORT_KEY_CHARS))]
    with_totals = add_running_total(
        long_convs.join(turns, "left_semi"),
        ["conv_id"],
        sort_keys,
        col("tokens"),
        ["text"],
    )
    offset = col("running") - col("tokens")
    needed_until = when((offset == 0) & _can_be_pinned(budget), col("total")).otherwise(
        offset + max_overlap
    )
    first = floor(offset / section_size)
    last = floor(needed_until / section_size)
    is_last_turn = col("running") == col("total")
    multi_section = with_totals.withColumn(
        "section", explode(sequence(first, last))
    ).withColumns(
        {"offset": offset, "is_carried": col("section") > first, "closes": is_last_turn}
    )
    return single_section.unionByName(multi_section.select(single_section.columns))


def _can_be_pinned(budget: int) -> Column:
    return (col("role") == "system") & (col("tokens") < budget)


def _aggregate_sections(
    turns: DataFrame, budget: int, template: ChatTemplate
) -> DataFrame:
    """Return one row per section, with an array of formatted ``turns`` and their prefix sums."""
    window = Window.partitionBy("conv_id", "section").orderBy(
        "offset", asc_nulls_last("turn"), "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_answer = col("role") == "assistant"
    answer_tokens = when(~is_answer, lead(when(is_answer, col("tokens"))).over(window))
    with_totals = turns.withColumns(
        {"end": F.sum("tokens").over(running_window), "answer": answer_tokens}
    )
    start = col("end") - col("tokens")
    formatted = concat(
        lit(template.turn_start),
        template.escape(col("role")),
        lit(template.text_start),
        "escaped",
        lit(template.turn_end),
    )
    turn = struct(
        start.alias("start"),
        "end",
        (col("end") + coalesce("answer", lit(0))).alias("exchange_end"),
        ((start == 0) & (col("offset") == 0) & _can_be_pinned(budget)).alias(
            "is_pinned"
        ),
        "is_carried",
        when(is_answer, length("escaped")).alias("target_chars"),
        formatted.alias("formatted"),
    )
    return (
        with_totals.withColumn("escaped", template.escape(col("text")))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            bool_or("closes").alias("closes"),
        )
    )


def _choose_spans(turns: Column, budget: int, max_overlap: int) -> Column:
    """Pack windows greedily and return the token offsets of their ``history`` and ``new`` turns."""
    first_turn = turns[0]
    pinned_tokens = when(first_turn["is_pinned"], first_turn["end"]).otherwise(0)
    capacity = budget - pinned_tokens

    def make_span(history_start: Column, new_start: Column) -> Column:
        return array(struct(history_start.alias("history"), new_start.alias("new")))

    def pack_turn(spans: Column, turn: Column) -> Column:
        start = turn["start"]
        current = try_element_at(spans, lit(-1))
        exchange_fits = turn["exchange_end"] - start <= capacity
        end = when(exchange_fits, turn["exchange_end"]).otherwise(turn["end"])
        fits = (start == current["new"]) | (end - current["history"] <= capacity)
        min_start = greatest(start - max_overlap, end - capacity, pinned_tokens)
        history_start = array_min(
            F.filter(turns["start"], lambda offset: offset >= min_start)
        )
        new_span = make_span(least(history_start, start), start)
        return when(fits, spans).otherwise(concat(spans, new_span))

    system_is_new = first_turn["is_pinned"] & ~first_turn["is_carried"]
    initial = F.filter(make_span(pinned_tokens, pinned_tokens), lambda _: system_is_new)
    new_turns = F.filter(turns, lambda turn: ~turn["is_pinned"] & ~turn["is_carried"])
    return aggregate(
        new_turns, initial.cast("array<struct<history: long, new: long>>"), pack_turn
    )


def _get_window_turns(turns: Column, spans: Column) -> Column:
    """Return an array of turns for each span, with an ``is_repeated`` flag on every turn."""

    def get_span_turns(span: Column, index: Column) -> Column:
        def is_in_window(turn: Column) -> Column:
            is_later = coalesce(
                turn["start"] >= get(spans, index + 1)["new"], lit(False)
            )
            return turn["is_pinned"] | ((turn["start"] >= span["history"]) & ~is_later)

        def flag_repeated(turn: Column) -> Column:
            is_repeated = turn["is_carried"] | (
                (index > 0) & (turn["start"] < span["new"])
            )
            return turn.withField("is_repeated", is_repeated)

        return transform(F.filter(turns, is_in_window), flag_repeated)

    return transform(spans, get_span_turns)


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    def add_loss_span(acc: Column, turn: Column) -> Column:
        n_chars = acc["written"] + length(turn["formatted"])
        end = n_chars - len(template.turn_end)
        target = struct((end - turn["target_chars"]).alias("start"), end.alias("end"))
        is_target = turn["target_chars"].isNotNull() & ~turn["is_repeated"]
        spans = when(is_target, array_append(acc["spans"], target)).otherwise(
            acc["spans"]
        )
        return struct(n_chars.alias("written"), spans.alias("spans"))

    zero = lit(0).cast("long")
    initial = struct(zero, array()).cast(
        "struct<written: long, spans: array<struct<start: long, end: long>>>"
    )
    n_tokens = aggregate(
        "turns", zero, lambda acc, turn: acc + turn["end"] - turn["start"]
    )
    return windows.select(
        "conv_id",
        "section",
        "window",
        array_join("turns.formatted", "").alias("text"),
        aggregate("turns", initial, add_loss_span, lambda acc: acc["spans"]).alias(
            "loss_spans"
        ),
        n_tokens.alias("n_tokens"),
        size(F.filter("turns", lambda turn: turn["is_repeated"])).alias(
            "n_repeated_turns"
        ),
        "is_only_section",
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally, even inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
