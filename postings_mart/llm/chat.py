"""Build training examples from multi-party conversations, one per participant.

In each example, one participant is the assistant, the others are named users, and the loss mask selects
the assistant's turns. Implemented entirely with native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postings_mart.functions.basics import let
from postings_mart.llm.common.arrays import prefix_sums
from postings_mart.llm.common.documents import sanitize_text
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import running_total
from postings_mart.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# Per-turn overhead in characters for markers and the header, used when sizing parts.
TURN_CHARS = 40


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening, role, name_prefix and name (users only), header_end, content, closing, separator."""

    opening: str = "<|im_start|>"
    name_prefix: str = " name="
    header_end: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space after their first character, to prevent turn injection."""
        for marker in {
            self.opening.strip(),
            self.header_end.strip(),
            self.closing.strip(),
        }:
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def _assign_parts(turns: DataFrame, max_chars: int) -> DataFrame:
    """Add a `part` column. Only oversized conversations are sorted here, and each sort is distributed across tasks."""
    turn_size = F.length("text") + TURN_CHARS
    conversation_sizes = turns.groupBy("conversation").agg(
        F.sum(turn_size).alias("size")
    )
    oversized = materialize(
        conversation_sizes.filter(F.col("size") > max_chars).select("conversation")
    )
    if oversized.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("bigint"))

    # Salt with the source partition ID so that even identical rows are spread across tasks.
    salted = turns.withColumn("origin", F.spark_partition_id())
    short_turns, long_turns = (
        lookup_join(
            salted,
            oversized,
            ["conversation"],
            spread_by=["place", "origin"],
            how=how,
            keys=turns,
        )
        for how in ("left_anti", "left_semi")
    )
    with_totals = running_total(
        long_turns, turn_size, ["place", "origin"], ["conversation"]
    )
    with_parts = with_totals.select(
        *turns.columns,
        F.floor((F.col("running_total") - turn_size) / max_chars).alias("part"),
    )
    return with_parts.union(short_turns.select(*turns.columns, F.lit(0)))


def _build_message(turn: Column, assistant: Column, template: ChatTemplate) -> Column:
    speaker = turn["place"]["speaker"]
    is_assistant = speaker.eqNullSafe(assistant)
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(is_assistant, "assistant")
        .otherwise("user")
    )
    name = F.when(
        role == "user", F.regexp_replace(template.defused(speaker), r"\s", "_")
    )
    prefixed_name = F.coalesce(F.concat(F.lit(template.name_prefix), name), F.lit(""))
    return F.struct(
        turn["place"]["turn"].alias("turn"),
        role.alias("role"),
        name.alias("name"),
        is_assistant.alias("in_loss"),
        F.concat(
            F.lit(template.opening), role, prefixed_name, F.lit(template.header_end)
        ).alias("header"),
        F.concat(template.defused(turn["text"]), F.lit(template.closing)).alias("body"),
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    """Return a struct of the rendered `text` and its `turns` with their character offsets."""

    def build_turn_span(message: Column, cumulative_length: Column) -> Column:
        end = cumulative_length - len(template.separator)
        metadata = (
            message[field].alias(field) for field in ("turn", "role", "name", "in_loss")
        )
        return F.struct(
            *metadata,
            (end - F.length(message["body"])).alias("start"),
            end.alias("end"),
        )

    def build_example(segments: Column) -> Column:
        turns = F.zip_with(
            messages,
            prefix_sums(F.transform(segments, lambda x: F.length(x))),
            build_turn_span,
        )
        return F.struct(F.concat_ws("", segments).alias("text"), turns.alias("turns"))

    def format_message(message: Column) -> Column:
        return F.concat(message["header"], message["body"], F.lit(template.separator))

    return let(F.transform(messages, format_message), build_example)


def render_per_participant(
    conversations: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_chars: int = 1_000_000,
) -> DataFrame:
    """Render each conversation once per participant, from rows of `conv_id`, `turn`, `text` and `speaker_col`.

    Returns `conv_id`, `part`, `assistant`, the rendered `text`, and `turns`. Each turn has `turn`, `role`, `name`,
    an `in_loss` flag, and the `start` and exclusive `end` code point offsets of its content plus closing marker.

    Every speaker except 'system' is a participant. Conversations longer than `max_chars` are split at turn boundaries
    into parts of about that size, so each group fits in a task. Each part is rendered for its own speakers. Turns
    are never split or dropped: a part with only system turns is rendered once, with a null `assistant`.

    Null turn numbers sort last, ties are broken by speaker and then by the MD5 of the text, and duplicate rows are
    kept. Null text is treated as empty, a null or blank speaker becomes 'unknown', and null is a valid `conv_id`.
    """
    if max_chars < 1:
        raise ValueError(f"max_chars must be at least 1, not {max_chars}")
    speaker = F.coalesce(
        F.nullif(F.trim(F.col(speaker_col).cast("string")), F.lit("")),
        F.lit(UNKNOWN_SPEAKER),
    )
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        speaker.alias("speaker"),
        F.md5(sanitize_text()).alias("tie"),
    )
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        sort_key.alias("place"),
        sanitize_text(),
    )

    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "text"))).alias(
        "dialogue"
    )
    dialogues = (
        _assign_parts(turns, max_chars)
        .groupBy("conversation", "part")
        .agg(sorted_turns)
    )
    participants = F.array_remove(F.array_distinct("dialogue.place.speaker"), SYSTEM)
    per_participant = dialogues.withColumn("assistant", F.explode_outer(participants))

    messages = F.transform(
        "dialogue", lambda turn: _build_message(turn, F.col("assistant"), template)
    )
    example = F.transform(
        F.array(messages),
        lambda bound_messages: _render_messages(bound_messages, template),
    )
    return per_participant.select(
        "conversation.conv_id", "part", "assistant", F.inline(example)
    )
