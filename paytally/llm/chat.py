"""Chat formatting by perspective rotation: render a dialogue with each participant as assistant.

The output is ChatML. One speaker's turns get the ``assistant`` role and are the training targets;
the other speakers become named users, and system turns are unchanged::

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.joins import skew_join
from paytally.operators.ordering import paginate

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 512


def rotate_perspectives(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per non-system speaker, who is recorded in ``perspective``.

    ``text`` is the rendered ChatML, and ``loss_spans`` are the code point ranges to train on: the
    content of each of the speaker's turns plus its end marker. For use with other templates,
    ``messages`` holds the same turns as ``role``, ``name``, ``content`` and the loss mask
    ``train``. Conversations are never truncated; they are split into rows of up to
    ``turns_per_part`` turns, numbered by ``part`` up to ``n_parts``.

    Turns are sorted by ``order_column``, nulls last, then by speaker and text; duplicate rows are
    kept. Null text is treated as empty, a null or empty speaker becomes ``unknown``, and turns with
    a null id form one conversation. A conversation with only system turns has no perspective and
    produces no rows. To prevent special token injection, ``<|`` in text becomes ``< |``, and names
    are restricted to letters, digits and ``_.-``. Other columns are ignored.
    """
    speaker = F.nullif(F.col(speaker_column).cast("string"), F.lit(""))
    content = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    sort_columns = ("unordered", "turn", "speaker", "content")
    cleaned = turns.select(
        # Wrap the id in a struct to make joins on it null-safe.
        F.struct(F.col(id_column).alias("id")).alias("conversation"),
        F.isnull(order_column).alias("unordered"),
        F.col(order_column).alias("turn"),
        F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.replace(content, F.lit("<|"), F.lit("< |")).alias("content"),
    )
    short_conversations, long_conversations = (
        paged.groupBy("conversation", "page_no", "page_count").agg(
            F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns")
        )
        for paged in paginate(cleaned, ["conversation"], sort_columns, turns_per_part)
    )
    speakers = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    perspective = F.explode(speakers).alias("perspective")
    # Render every part of a long conversation for each participant, even if they have no turn in it.
    participants = long_conversations.select("conversation", perspective).distinct()
    long_perspectives = skew_join(long_conversations, participants, ["conversation"])
    all_perspectives = short_conversations.select("*", perspective).unionByName(
        long_perspectives
    )

    return (
        all_perspectives.withColumn("messages", F.transform("turns", _build_message))
        .withColumn("rendered", F.transform("messages", _render_message))
        .select(
            F.col("conversation.id").alias(id_column),
            "perspective",
            F.col("page_no").alias("part"),
            F.col("page_count").alias("n_parts"),
            F.array_join("rendered", "").alias("text"),
            _compute_loss_spans(F.col("messages"), F.col("rendered")).alias(
                "loss_spans"
            ),
            "messages",
        )
    )


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    is_system = turn["speaker"] == SYSTEM
    name = F.regexp_replace(turn["speaker"], r"[^\p{L}\p{M}\p{N}_.-]", "_")
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, name).alias("name"),
        turn["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _render_message(message: Column) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(
        F.lit(TURN_START),
        header,
        F.lit("\n"),
        message["content"],
        F.lit(f"{TURN_END}\n"),
    )


def _compute_loss_spans(messages: Column, rendered: Column) -> Column:
    def get_lengths(message: Column, text: Column) -> Column:
        loss_length = F.when(
            message["train"], F.length(message["content"]) + len(TURN_END)
        )
        return F.struct(F.length(text).alias("length"), loss_length.alias("trained"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = acc["length"] + turn["length"]
        # Exclude the line feed after the end marker, which is part of the template.
        span = F.struct(
            (length - 1 - turn["trained"]).alias("start"), (length - 1).alias("end")
        )
        spans = F.when(F.isnull(turn["trained"]), acc["spans"])
        return F.struct(
            length.alias("length"),
            spans.otherwise(F.array_append(acc["spans"], span)).alias("spans"),
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(
        F.zip_with(messages, rendered, get_lengths), initial_value, accumulate_spans
    )["spans"]
