"""Rebuild conversations from the event log of a chat service, and format them for fine-tuning.

A log has one row per event: ``conv_id``, ``seq`` (increases over time), ``turn`` (the position of the message that the
event applies to), ``kind``, ``role`` and ``text``. An optional ``message_id`` distinguishes messages that share a turn.

==============  ==============================================================
``message``     posts a complete message, or the beginning of a streamed one
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text so far and begins another attempt
``delete``      removes the message, until it is posted or edited again
==============  ==============================================================

The log is partitioned by conversation, and that single shuffle serves both event reduction and rendering. Only built-in
expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.times import floor_div
from feedyard.llm.chat_templates import INSTRUCT_TEMPLATE, ChatTemplate
from feedyard.llm.frames import saved, saved_steps

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

# A conversation with more messages than this is processed and returned in parts, each spanning this many turn numbers.
TURNS_PER_PART = 1024

# A message with more events than this has its superseded events dropped before the shuffle instead of after it.
HOT_MESSAGE_EVENTS = 4096

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_PART_KEY = ("conv_id", "part", "is_whole")
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert final messages (``conv_id``, ``turn``, ``role``, ``text``) to an event log. Duplicate rows count once."""
    message_id = F.xxhash64(F.isnull("role"), "role", "text").alias("message_id")
    return messages.select(
        "conv_id",
        F.col("turn").alias("seq"),
        "turn",
        message_id,
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def reduce_events_to_messages(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    hot_message_events: int = HOT_MESSAGE_EVENTS,
) -> DataFrame:
    """Reduce an event log to its final messages: ``conv_id``, ``part``, ``is_whole``, ``turn``, ``role`` and ``text``.

    A message takes the latest non-null role of its events. An unsplit conversation has ``is_whole`` set and is part 0.

    - A null text or role becomes an empty string, a null ``seq`` sorts first, and a null ``conv_id`` or ``turn`` is a
      regular key value. Events with a null or unknown kind are ignored. Texts are never truncated.
    - Duplicate events count once. Among distinct events with the same ``seq``, deltas apply last, and remaining ties
      are broken by kind and text.
    - Other columns are ignored. Empty input produces empty output.
    """
    message_id = (
        F.col("message_id")
        if "message_id" in map(str.lower, events.columns)
        else F.lit(0)
    )
    valid_events = events.where(F.col("kind").isin(*KINDS)).select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        message_id.alias("message_id"),
        F.coalesce(F.col("seq").cast("long"), F.lit(_LOWEST)).alias("seq"),
        "kind",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    is_delta = F.col("kind") == DELTA
    last_reset = F.col("restart")
    event = F.struct("seq", is_delta.alias("appends"), "kind", "text")
    histories = (
        _mitigate_event_skew(valid_events, turns_per_part, hot_message_events)
        .repartition("conv_id", "part")
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(
            F.sort_array(F.collect_set(event)).alias("steps"),
            F.max(F.when(~is_delta, event)).alias("restart"),
            F.max(F.when(F.isnotnull("role"), F.struct("seq", "role"))).alias("named"),
        )
    )
    active_events = F.filter(
        "steps", lambda event: last_reset.isNull() | (event >= last_reset)
    )
    role = F.coalesce("named.role", F.lit(""))
    text = F.array_join(active_events["text"], "")
    messages = histories.where(~last_reset["kind"].eqNullSafe(DELETE))
    return messages.select(*_PART_KEY, "turn", role.alias("role"), text.alias("text"))


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    *,
    learn_closing: bool = False,
) -> DataFrame:
    """Apply a chat template to the output of ``reduce_events_to_messages``.

    Returns ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``text`` and ``loss_spans``. The full text of a
    conversation is its parts concatenated in order. The loss mask has a zero-based ``start`` and a ``length``, in code
    points, for each message whose role is in ``loss_roles``. ``learn_closing`` extends it over the closing delimiter.

    Messages are ordered by turn (nulls last), then by role and text. An empty message keeps its delimiters.
    """
    opening = F.col("opening")
    body = F.col("body")
    closing = F.col("closing")
    template_columns = {
        "opening": template.opening(F.col("role")),
        "body": template.escape(F.col("text")),
        "closing": template.closing(F.col("role")),
    }
    turn_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_length = F.length(opening) + F.length(body) + F.length(closing)
    start = (
        F.sum(turn_length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_length
    )
    with_offsets = messages.withColumns(template_columns).withColumn(
        "start", start.cast("int")
    )

    loss_length = (
        F.length(body) + F.length(closing) if learn_closing else F.length(body)
    )
    span = F.struct(
        (F.col("start") + F.length(opening)).alias("start"), loss_length.alias("length")
    )
    turn = F.struct("start", F.concat(opening, body, closing).alias("text"))
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*loss_roles), span))
        ).alias("loss_spans"),
    )


def compute_round_trip_digests(
    rendered: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``render_conversations`` into one row of digests per conversation, to compare to its source.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the mask. ``n_turns`` and ``formatted_chars`` are counts. Digests of
    parts cannot be combined, so this check, unlike rendering, needs each conversation to fit in a single value.
    """
    text, line_feed = F.col("text"), F.lit("\n")
    lines = F.transform(
        template.read_turns(text),
        lambda turn: F.concat(turn.role, line_feed, turn.text, line_feed),
    )
    loss_text = F.array_join(template.read_spans(text, F.col("loss_spans")), "")
    parts = rendered.select(
        *_PART_KEY,
        F.length(text).alias("size"),
        lines.alias("lines"),
        loss_text.alias("loss"),
    )

    # Hash unsplit conversations before the shuffle, so that only the text of split ones is shuffled.
    contents = {"turns": F.array_join("lines", ""), "loss": F.col("loss")}
    partials = {
        name: F.when(F.col("is_whole"), F.sha2(value, 256)).otherwise(value)
        for name, value in contents.items()
    }
    parts = parts.withColumns(
        {"n_turns": F.size("lines"), "loss_chars": F.length("loss"), **partials}
    )
    conversations = parts.groupBy("conv_id", "is_whole").agg(
        *[F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "size")],
        *[
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
            ).alias(name)
            for name in partials
        ],
    )
    turns_hash, loss_hash = (
        F.when(F.col("is_whole"), F.col(name)).otherwise(F.sha2(name, 256))
        for name in partials
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        turns_hash.alias("turns_sha256"),
        "loss_chars",
        loss_hash.alias("loss_sha256"),
        F.col("size").alias("formatted_chars"),
    )


def _mitigate_event_skew(
    events: DataFrame, turns_per_part: int, hot_message_events: int
) -> DataFrame:
    """Assign each event a ``part`` and drop superseded events of hot messages, so that no key overloads a task.

    Long conversations and hot messages are detected by counting, which shuffles no text. Both tables are materialized,
    so that Spark knows their actual size and broadcasts them only when they are small.
    """
    seq = F.col("seq")
    with saved_steps(events.sparkSession, "chats") as checkpoint:
        message_stats = checkpoint(
            events.groupBy(F.struct(*_MESSAGE_KEY).alias("message")).agg(
                F.count("*").alias("events"),
                F.max(F.when(F.col("kind") != DELTA, seq)).alias("restarted"),
                F.max(F.when(F.isnotnull("role"), seq)).alias("named"),
            )
        )
        hot_messages = saved(message_stats.where(F.col("events") > hot_message_events))
        message_counts = message_stats.groupBy(
            F.struct("message.conv_id").alias("conversation")
        ).count()
        long_conversations = saved(
            message_counts.where(F.col("count") > turns_per_part)
        )

    is_needed = (
        F.isnull("restarted") | (seq >= F.col("restarted")) | (seq == F.col("named"))
    )
    pruned = events.join(
        hot_messages, F.struct(*_MESSAGE_KEY) == F.col("message"), "left"
    ).where(is_needed)
    is_whole = F.isnull("conversation")
    part = F.when(is_whole, 0).otherwise(
        F.coalesce(floor_div(F.col("turn"), turns_per_part), F.lit(_HIGHEST))
    )
    flagged = pruned.join(
        long_conversations, F.struct("conv_id") == F.col("conversation"), "left"
    )
    return flagged.select(
        *events.columns, part.alias("part"), is_whole.alias("is_whole")
    )
