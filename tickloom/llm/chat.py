"""Chat formatting: split conversations into bounded training windows with a loss mask.

Each turn is rendered as ``<|turn|>role<|text|>text<|end|>``. Conversations are split into windows
at turn boundaries using prefix sums of token counts. Each window after the first starts with the
system turn and recent history as context only, so the loss mask covers every assistant message
exactly once. Implemented entirely in Spark SQL.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.operators.joins import lookup_join
from tickloom.session import checkpoint_df

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
SYSTEM, ASSISTANT = "system", "assistant"

# The three markers and the role are one token each.
_TEMPLATE_TOKENS = 4

# Matches what follows a control token's opening bracket. Covers this template and other common
# ones, whose markers a tokenizer might also treat as special tokens.
_CONTROL_TOKEN_PATTERN = r"\\*+(?:\||/?s>|/?INST\]|/?SYS>>)"

# Non-null join key, so that rows with a null id still match in joins.
_CONVERSATION_KEY = ["conversation", "anonymous"]

# Long conversations are renumbered in blocks whose turn numbers differ only in this many low bits.
_BLOCK_BITS = 10


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: Maximum tokens per window, including the system turn and history.
        history_turns: Maximum number of preceding turns repeated as history.
        history_tokens: Maximum tokens used for history.
        segment_turns: Turns per segment. Windows always end at segment boundaries, which bounds
            the number of turns a task processes at once.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("the history must be shorter than a segment")


def escape_control_tokens(text: Column | str) -> Column:
    """Escape control tokens with a backslash after the opening bracket. Other text is unchanged."""
    return regexp_replace(text, rf"([<\[])(?={_CONTROL_TOKEN_PATTERN})", r"$1\\")


def unescape_control_tokens(text: Column | str) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_PATTERN})", "$1")


def estimate_token_count(text: Column | str) -> Column:
    """Estimate tokens without a vocabulary: one per four letters, three digits or other symbol."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"))


def format_chats(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Format the conversations in ``turns_df`` (conv_id, turn, role, text) as one row per window.

    Each window has ``conv_id``, ``text``, ``n_tokens``, ``first_turn`` (the position of its first
    new turn), ``repeated_turns`` (the number of context turns before that) and ``loss_spans`` (the
    ``[start, end)`` code point range of each new assistant message). ``segmented`` is true if the
    conversation spans multiple segments. ``token_count`` gives the number of tokens in a turn's
    text and defaults to ``estimate_token_count``.

    Turns are never truncated or dropped: one that cannot fit gets a window flagged ``over_budget``.
    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Only a conversation's first turn can be its system turn. Other
    columns are ignored.
    """
    text = ifnull("text", lit(""))
    text_tokens = (
        estimate_token_count(text)
        if token_count is None
        else ifnull(token_count, lit(0))
    )
    normalized_df = turns_df.select(
        "conv_id",
        ifnull(col("conv_id").cast("string"), lit("")).alias("conversation"),
        col("conv_id").isNull().alias("anonymous"),
        ifnull(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        ifnull("role", lit("")).alias("role"),
        text.alias("text"),
        (text_tokens.cast("long") + _TEMPLATE_TOKENS).alias("tokens"),
    )
    return _render_windows(
        _plan_windows(_split_into_segments(normalized_df, budget), budget), budget
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` (role, text) and loss ``targets``, parsed from its text."""

    def parse_turn(turn: Column) -> Column:
        content = substr(turn, lit(len(TURN) + 1))
        role, text = (
            unescape_control_tokens(substring_index(content, TEXT, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape_control_tokens(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    rendered_turns = split("text", re.escape(END))
    first_new = col("repeated_turns") + 1
    turns = transform(
        F.slice(rendered_turns, first_new, size(rendered_turns) - first_new), parse_turn
    )
    return windows_df.withColumns(
        {"turns": turns, "targets": transform("loss_spans", extract_target)}
    )


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and targets.

    Intended for auditing: digests cannot be partially aggregated, so each conversation must fit in
    one row. Only segmented conversations are shuffled. The rest are hashed in the same task that
    formats them.
    """
    return _compute_digests(windows_df.filter("NOT segmented")).union(
        _compute_digests(windows_df.filter("segmented"))
    )


def _compute_digests(windows_df: DataFrame) -> DataFrame:
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parts = struct(
        "first_turn",
        _concat_texts(lines).alias("lines"),
        _concat_texts("targets").alias("loss"),
    )
    conversations_df = (
        parse_windows(windows_df)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(parts)).alias("parts"),
        )
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(_concat_texts("parts.lines"), 256).alias("turns_sha256"),
        length(_concat_texts("parts.loss")).cast("long").alias("loss_chars"),
        sha2(_concat_texts("parts.loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_into_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect ``turns`` per ``segment``; ``borrowed`` counts leading turns from earlier segments.

    Only multi-segment conversations are renumbered, so the rest are shuffled just once.
    """
    segment_size = budget.segment_turns
    long_counts_df = checkpoint_df(
        turns_df.groupBy(_CONVERSATION_KEY).count().filter(col("count") > segment_size)
    )
    turns_df = lookup_join(turns_df, long_counts_df, _CONVERSATION_KEY, "left")
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "text", "tokens"))
    ).alias("turns")
    segment_defaults = {"segment": lit(0), "borrowed": lit(0), "segmented": lit(False)}
    unsegmented_df = (
        turns_df.filter("count IS NULL")
        .groupBy("conv_id")
        .agg(sorted_turns)
        .withColumns(segment_defaults)
    )

    turn_idx = col("turn")
    last_segment = floor((col("count") - 1) / segment_size)
    is_system = (turn_idx == 0) & (col("role") == SYSTEM)
    end_segment = when(is_system, last_segment).otherwise(
        floor((turn_idx + budget.history_turns) / segment_size)
    )
    segmented_df = (
        _renumber_turns(turns_df.filter("count IS NOT NULL"))
        .withColumn(
            "segment",
            explode(
                sequence(
                    floor(turn_idx / segment_size), least(end_segment, last_segment)
                )
            ),
        )
        .groupBy("conv_id", "segment")
        .agg(
            sorted_turns,
            count_if(turn_idx < col("segment") * segment_size)
            .cast("int")
            .alias("borrowed"),
        )
        .withColumn("segmented", lit(True))
    )
    return unsegmented_df.unionByName(segmented_df)


def _renumber_turns(turns_df: DataFrame) -> DataFrame:
    """Renumber each conversation's turns from 0 using per-block row numbers plus block offsets.

    Blocks skewed by duplicate turn numbers are split further by turn, role and text prefix, which
    preserves the sort order.
    """
    coarse_key = shiftright("turn", _BLOCK_BITS)
    skewed_df = turns_df.groupBy(*_CONVERSATION_KEY, coarse_key.alias("coarse")).agg(
        count("*").alias("crowd")
    )
    skewed_df = checkpoint_df(skewed_df.filter(col("crowd") > 4 << _BLOCK_BITS))
    fine_key = when(
        col("crowd").isNotNull(), struct("turn", "role", left("text", lit(16)))
    )
    blocked_df = lookup_join(
        turns_df.withColumn("coarse", coarse_key),
        skewed_df,
        skewed_df.columns[:-1],
        "left",
    )
    blocked_df = blocked_df.withColumn(
        "block", struct("coarse", fine_key.alias("fine"))
    )

    block_keys = [*_CONVERSATION_KEY, "block"]
    block_offset = F.sum("size").over(
        Window.partitionBy(_CONVERSATION_KEY).orderBy("block")
    ) - col("size")
    block_sizes_df = blocked_df.groupBy(block_keys).agg(count("*").alias("size"))
    row_number = F.row_number().over(
        Window.partitionBy(block_keys).orderBy("turn", "role", "text")
    )
    joined_df = blocked_df.join(
        block_sizes_df.select(*block_keys, block_offset.alias("earlier")), block_keys
    )
    return joined_df.withColumn("turn", col("earlier") + row_number - 1).select(
        turns_df.columns
    )


def _plan_windows(segments_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per window. History starts at ``context`` and new turns start at ``first``."""
    has_system = (col("turns")[0]["role"] == SYSTEM).cast("int")
    segments_df = segments_df.withColumns(
        {"before": _prefix_sums("turns.tokens"), "system": has_system}
    )
    segments_df = with_pushdown_barrier(segments_df, "before", "system")
    token_offsets = col("before")
    n_system = col("system")

    def fits_budget(context_start: Column, last_turn: Column) -> Column:
        return (
            token_offsets[last_turn + 1]
            - token_offsets[context_start]
            + token_offsets[n_system]
            <= budget.tokens
        )

    def start_window(first_new: Column) -> Column:
        def history_fits(context_start: Column) -> Column:
            return fits_budget(context_start, first_new) & (
                token_offsets[first_new] - token_offsets[context_start]
                <= budget.history_tokens
            )

        min_start = greatest(first_new - budget.history_turns, n_system)
        max_start = greatest(first_new, n_system)
        context_start = coalesce(
            array_min(F.filter(sequence(min_start, max_start), history_fits)), max_start
        )
        return array(struct(context_start.alias("context"), first_new.alias("first")))

    def add_turn(windows: Column, turn_idx: Column) -> Column:
        context_start = element_at(windows, -1)["context"]
        in_current_window = (turn_idx <= greatest("borrowed", n_system)) | fits_budget(
            context_start, turn_idx
        )
        return when(in_current_window, windows).otherwise(
            concat(windows, start_window(turn_idx))
        )

    new_turn_indices = sequence("borrowed", size("turns") - 1)
    windows_df = segments_df.withColumn(
        "windows", aggregate(new_turn_indices, start_window(col("borrowed")), add_turn)
    )
    windows_df = with_pushdown_barrier(windows_df, "windows").select(
        "*", posexplode("windows").alias("n", "window")
    )
    end = ifnull(get("windows", col("n") + 1)["first"], size("turns"))
    context_start = col("window.context")
    first_new = col("window.first")
    turns = concat(
        F.slice("turns", 1, n_system),
        F.slice("turns", context_start + 1, end - context_start),
    )
    return windows_df.select(
        "conv_id",
        "segmented",
        (col("segment") * budget.segment_turns + first_new - col("borrowed")).alias(
            "first_turn"
        ),
        (n_system + first_new - context_start).alias("repeated_turns"),
        (
            token_offsets[n_system] + token_offsets[end] - token_offsets[context_start]
        ).alias("n_tokens"),
        turns.alias("turns"),
    )


def _render_windows(windows_df: DataFrame, budget: WindowBudget) -> DataFrame:
    headers = transform(
        "turns.role",
        lambda role: concat(lit(TURN), escape_control_tokens(role), lit(TEXT)),
    )
    bodies = transform(
        "turns.text", lambda text: concat(escape_control_tokens(text), lit(END))
    )
    rendered_turns = zip_with(
        "heads", bodies, lambda header, body: concat(header, body)
    )
    windows_df = windows_df.withColumn("heads", headers).withColumn(
        "written", rendered_turns
    )
    windows_df = windows_df.withColumn(
        "at", _prefix_sums(transform("written", lambda turn: length(turn)))
    )

    def build_loss_span(turn_idx: Column) -> Column:
        start = col("at")[turn_idx] + length(col("heads")[turn_idx])
        end = col("at")[turn_idx + 1] - len(END)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    new_turn_indices = sequence("repeated_turns", size("turns") - 1)
    target_indices = F.filter(
        new_turn_indices, lambda turn_idx: col("turns")[turn_idx]["role"] == ASSISTANT
    )
    return with_pushdown_barrier(windows_df, "heads", "written", "at").select(
        "conv_id",
        "first_turn",
        "repeated_turns",
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        "segmented",
        _concat_texts("written").alias("text"),
        transform(target_indices, build_loss_span).alias("loss_spans"),
    )


def _prefix_sums(values: Column | str) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""

    def append_sum(acc: Column, value: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + value))

    return aggregate(values, array(lit(0).cast("long")), append_sum)


def _concat_texts(texts: Column | str) -> Column:
    return array_join(texts, "")
