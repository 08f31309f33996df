"""Build chat examples from multi-party conversations, one per participant's perspective.

In each perspective, the participant's own turns get the assistant role and are trained on. All
other participants are named users. Uses only built-in Spark functions. Texts are shuffled once,
plus once more where heavily duplicated turn numbers would cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm.documents import sanitize_text
from ridemill.llm.spans import let, prefix_scan
from ridemill.operators.joins import broadcast_if_small, join_null_safe
from ridemill.storage import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
BLOCK_TURNS = 1024
BUCKET_ROWS = 4096
PART_CHARS = 1 << 18

_BLOCK_KEYS = ["conversation", "block"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, each at least two characters long. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape delimiters by inserting a space, so they cannot open or close a message."""
        for delimiter in (self.opening, self.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
    lot_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Render each conversation once per participant.

    The input needs ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Each
    output row has the ``perspective``, the rendered ``text``, its ``messages`` and a ``loss_mask``:
    the code point ranges covering the participant's own content and its closing delimiter.

    Conversations do not need to fit in one task. Each is split into a ``block`` per ``block_turns``
    turn numbers, each block into a bucket (``lot``) per ``lot_rows`` rows, and each bucket into a
    ``part`` per ``part_chars`` characters, always at turn boundaries. Concatenating a participant's
    texts ordered by ``block``, ``lot`` and ``part`` gives the full conversation.

    ``system`` is not a participant: it keeps its role in every perspective, and a system-only
    conversation is rendered once with a null perspective. Null or blank speakers become ``unknown``
    and null texts become empty. Null turn numbers sort first, and ties are broken by bucket,
    speaker and text. Duplicate rows are rendered once. Null ids form a single conversation. Other
    columns are ignored, and empty input gives an empty result.
    """
    speaker_name = F.trim(F.regexp_replace(sanitize_text(speaker_col), r"\s+", " "))
    df = turns.select(
        # Structs compare null fields as equal, so null ids and turns need no null-safe join.
        F.struct("conv_id").alias("conversation"),
        F.struct(F.expr(f"turn div {block_turns:d} AS number")).alias("block"),
        "turn",
        template.defused(
            F.when(speaker_name != "", speaker_name).otherwise(UNKNOWN_SPEAKER)
        ).alias("speaker"),
        template.defused(sanitize_text()).alias("content"),
    )
    df = _assign_buckets(df, lot_rows)
    perspectives_df = _group_into_parts(df, part_chars).join(
        _participants(df), _BLOCK_KEYS, "left"
    )
    rendered_messages = F.transform(
        "turns", lambda turn: _render_message(turn, F.col("perspective"), template)
    )
    assistant_messages = F.filter(
        "messages", lambda message: message["role"] == "assistant"
    )
    return (
        perspectives_df.withColumn("pieces", rendered_messages)
        .withColumn("messages", _add_message_offsets(F.col("pieces")))
        .select(
            "conversation.conv_id",
            "perspective",
            F.col("block.number").alias("block"),
            "block.lot",
            "part",
            F.array_join("pieces.rendered", "").alias("text"),
            "messages",
            F.transform(
                assistant_messages, lambda m: m.dropFields("turn", "role", "speaker")
            ).alias("loss_mask"),
        )
    )


def _assign_buckets(df: DataFrame, lot_rows: int) -> DataFrame:
    """Add a bucket id (``lot``) to ``block``. Only null or duplicate turns need extra buckets."""
    block_sizes = df.groupBy(_BLOCK_KEYS).count()
    oversized_blocks = materialize(
        block_sizes.filter(F.col("count") > lot_rows).select(_BLOCK_KEYS),
        "crowded-blocks",
    )
    if oversized_blocks.isEmpty():
        return _with_bucket(df, F.lit(0))
    oversized_blocks = broadcast_if_small(oversized_blocks)
    oversized_df = materialize(
        df.join(oversized_blocks, _BLOCK_KEYS, "semi").distinct(), "crowded-turns"
    )
    regular_df = _with_bucket(df.join(oversized_blocks, _BLOCK_KEYS, "anti"), F.lit(0))
    return regular_df.unionByName(_split_oversized_blocks(oversized_df, lot_rows))


def _split_oversized_blocks(df: DataFrame, lot_rows: int) -> DataFrame:
    """Fill buckets in turn order, hash-distributing any turn number that spans several buckets."""
    running_count = F.sum("count").over(Window.partitionBy(_BLOCK_KEYS).orderBy("turn"))
    first = F.floor((running_count - F.col("count")) / lot_rows)
    last = F.floor((running_count - 1) / lot_rows)
    bucket_ranges = df.groupBy(*_BLOCK_KEYS, "turn").count()
    bucket_ranges = bucket_ranges.select(
        *_BLOCK_KEYS, "turn", first.alias("first"), (last - first + 1).alias("lots")
    )
    bucket_ranges = broadcast_if_small(materialize(bucket_ranges, "turn-lots"))
    bucket = F.col("first") + F.pmod(F.xxhash64("speaker", "content"), "lots")
    return _with_bucket(
        join_null_safe(df, bucket_ranges, [*_BLOCK_KEYS, "turn"]), bucket
    ).select(df.columns)


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    # As a separate key column, a literal bucket would be constant-folded, losing the partitioning.
    return df.withColumn(
        "block", F.col("block").withField("lot", bucket.cast("bigint"))
    )


def _group_into_parts(df: DataFrame, part_chars: int) -> DataFrame:
    """Deduplicate, split into parts and collect sorted ``turns``, with one shuffle by bucket."""
    sort_cols = ["turn", "speaker", "content"]
    preceding_window = (
        Window.partitionBy(_BLOCK_KEYS)
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chars_before = F.sum(F.length("content") + F.length("speaker")).over(
        preceding_window
    )
    return (
        df.repartition(*_BLOCK_KEYS)
        .distinct()
        .withColumn("part", F.floor(F.coalesce(chars_before, F.lit(0)) / part_chars))
        .groupBy(*_BLOCK_KEYS, "part")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns"))
    )


def _participants(df: DataFrame) -> DataFrame:
    """Pair each bucket with every ``perspective`` in its conversation, without reading text."""
    speakers = (
        df.filter(F.col("speaker") != SYSTEM)
        .select("conversation", "speaker")
        .distinct()
    )
    buckets = df.select(_BLOCK_KEYS).distinct()
    return buckets.join(
        speakers.withColumnRenamed("speaker", "perspective"), "conversation"
    )


def _render_message(
    turn: Column, perspective: Column, template: ChatTemplate
) -> Column:
    speaker = turn["speaker"]
    role = F.when(speaker == SYSTEM, SYSTEM).when(speaker == perspective, "assistant")
    header = F.coalesce(role, F.concat(F.lit("user name="), speaker))
    body = F.concat(turn["content"], F.lit(template.closing))
    return F.struct(
        turn["turn"].alias("turn"),
        F.coalesce(role, F.lit("user")).alias("role"),
        speaker.alias("speaker"),
        F.length(body).alias("body_chars"),
        F.concat(F.lit(template.opening), header, F.lit("\n"), body, F.lit("\n")).alias(
            "rendered"
        ),
    )


def _add_message_offsets(rendered_messages: Column) -> Column:
    """Add ``start`` and ``end`` offsets covering each message's content and closing delimiter."""

    def with_offsets(message: Column, cumulative_chars: Column) -> Column:
        end = cumulative_chars - len("\n")
        annotated = message.withField("start", end - message["body_chars"]).withField(
            "end", end
        )
        return annotated.dropFields("body_chars", "rendered")

    def compute_offsets(messages: Column) -> Column:
        lengths = F.transform(messages, lambda message: F.length(message["rendered"]))
        return F.zip_with(
            messages,
            prefix_scan(lengths, lambda left, right: left + right),
            with_offsets,
        )

    return let(rendered_messages, compute_offsets)
