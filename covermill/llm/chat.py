"""Reconstruct training transcripts from a chat service's event log."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.batches import map_records
from covermill.llm.frames import text_or_empty
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import distinct_on, add_preceding_aggregates
from covermill.workspace import stage

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_REWRITE_KINDS = ("edit", "regenerate")
_UNNUMBERED_PART = 2**63 - 1
_EVENT_COLUMNS = ("turn", "seq", "kind", "role", "text")
# Events are replayed per part: a span of turn numbers or, in an oversized span, a slice of one turn.
_PART_KEY_COLUMNS = ("conv_id", "span", "own_turn", "slice")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `role_start` role `role_end` text `turn_end`.

    Markers and `reserved` strings inside a role or text are escaped by inserting a backslash after
    their first character, and existing backslashes are doubled. Content therefore cannot be parsed
    as a marker, and `unescape` restores it exactly.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need two visible characters and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"The end of a text could run into the marker {marker!r}"
                )

    @property
    def controls(self) -> list[str]:
        """The control strings, which never occur in escaped content."""
        markers = (self.role_start, self.role_end, self.turn_end, *self.reserved)
        return [marker.strip() for marker in markers]

    @cached_property
    def _control_starts(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(text[0])}(?={re.escape(text[1:])})"
                for text in self.controls
            )
        )

    def escape(self, content: str) -> str:
        """Escape backslashes and control strings in `content`."""
        return self._control_starts.sub(r"\g<0>\\", content.replace("\\", "\\\\"))

    def unescape(self, content: str) -> str:
        """Restore the original content from the output of `escape`."""
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def render(
        self, messages: Iterable[tuple[str, str]], loss_roles: Iterable[str]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs, returning the transcript and the `loss_roles` text spans."""
        turns, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = self.role_start + self.escape(role) + self.role_end
            body = self.escape(text)
            if role in loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            turns.append(header + body + self.turn_end)
            offset += len(turns[-1])
        return "".join(turns), loss_spans

    def parse(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered transcript back into (role, text) pairs."""
        for turn in transcript.split(self.turn_end)[:-1]:
            role, text = turn.removeprefix(self.role_start).split(self.role_end, 1)
            yield self.unescape(role), self.unescape(text)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to a log with one event per row."""
    return turns.selectExpr(
        "conv_id", "turn", "bigint(NULL) AS seq", "'message' AS kind", "role", "text"
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Replay an event log (conv_id, turn, seq, kind, role, text) and render the final messages.

    `turn` is a message's position in its conversation and `seq` is the event sequence number.
    Each event is applied according to its `kind`:

    - `message`: starts a new message, after any existing messages in the turn;
    - `delta`: appends streamed text to the turn's latest message;
    - `edit` or `regenerate`: replaces that message's text with the event's text. This forks the
      conversation, so later turns that started before this event are dropped;
    - `delete`: removes that message.

    Returns conv_id, part, n_parts, n_turns, text and loss_spans, the half-open code point ranges
    covering the texts of `loss_roles`. To mitigate skew from very long conversations, each is split
    into parts that are replayed by separate tasks. A part covers `turns_per_part` turn numbers, or
    that many messages where many share a turn or have a null turn. Concatenating the parts in
    order gives the full transcript.

    Null texts and roles are treated as empty. Null turns sort last, and rows with a null conv_id
    form one conversation. Unknown event kinds are ignored, and an event with no preceding `message`
    starts one implicitly. Ties are broken by kind, role and text. A turn's events are deduplicated
    by seq, keeping the first, so redelivery is idempotent; events with a null seq are all applied
    and sort first. Texts are never truncated, other columns are ignored, and an empty log returns
    no rows.
    """
    event_log = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        F.col("conv_id").cast("long"),
        F.expr(
            f"coalesce(bigint(turn) div {turns_per_part}, {_UNNUMBERED_PART}) AS span"
        ),
        F.col("turn").cast("long"),
        "seq",
        "kind",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    event_log = _split_oversized_spans(event_log, turns_per_part).select(
        *_PART_KEY_COLUMNS, *_EVENT_COLUMNS
    )
    sorted_events = (
        event_log.unionByName(_build_part_metadata(event_log), allowMissingColumns=True)
        .repartition(*_PART_KEY_COLUMNS)
        .sortWithinPartitions(*_PART_KEY_COLUMNS, F.isnull("n_parts"), *_EVENT_COLUMNS)
    )

    def render_parts(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_records in groupby(
            records, itemgetter(slice(len(_PART_KEY_COLUMNS)))
        ):
            *_, part, n_parts, fork_seq = next(part_records)
            messages = list(
                _replay_events(
                    (event[len(_PART_KEY_COLUMNS) : -3] for event in part_records),
                    fork_seq,
                )
            )
            yield key[0], part, n_parts, len(messages), *template.render(
                messages, loss_roles
            )

    return map_records(
        sorted_events,
        render_parts,
        "conv_id long, part long, n_parts long, n_turns long, text string, "
        "loss_spans array<struct<start: long, end: long>>",
    )


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and compute counts and checksums per conversation.

    turns_sha256 covers the role, line feed, text and line feed of every turn; loss_chars and
    loss_sha256 cover the unescaped text under the loss mask. Single-part conversations are audited
    before the shuffle. Hashing is order-dependent, so each multi-part conversation is streamed
    through one task, which holds one part at a time.
    """

    def compute_metrics(parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for transcript, spans in parts:
            formatted_chars += len(transcript)
            for role, text in template.parse(transcript):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in spans:
                loss_text = template.unescape(transcript[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit_single_part(records: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, *content, n_parts in records:
            if n_parts == 1:
                yield conv_id, part, None, None, compute_metrics([content])
            else:
                yield conv_id, part, *content, None

    def audit_multi_part(records: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, audit), parts in groupby(records, itemgetter(0, 4)):
            yield conv_id, *(
                audit.values() if audit else compute_metrics(row[2:4] for row in parts)
            )

    metrics_schema = """
        n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
    """
    parts = transcripts.select("conv_id", "part", "text", "loss_spans", "n_parts")
    schema = f"{parts.drop('n_parts').schema.toNullable().toDDL()}, audit struct<{metrics_schema}>"
    partitioned = map_records(parts, audit_single_part, schema).repartition("conv_id")
    sorted_parts = partitioned.sortWithinPartitions("conv_id", "part")
    return map_records(
        sorted_parts, audit_multi_part, f"conv_id long, {metrics_schema}"
    )


def _split_oversized_spans(events: DataFrame, size: int) -> DataFrame:
    """Add the remaining `_PART_KEY_COLUMNS`, splitting spans with more than 2 * `size` messages.

    Splits fall on `message` events, so each slice can be replayed without the previous one.
    """
    span_keys = ["conv_id", "span"]
    turn_keys = ["conv_id", "turn"]
    is_message = F.expr("int(kind = 'message')")
    oversized_spans = stage(
        events.groupBy(*span_keys)
        .agg(F.sum(is_message).alias("n"))
        .where(F.col("n") > 2 * size)
    )
    unsplit_columns = {
        "own_turn": F.lit(None).cast("long"),
        "slice": F.lit(0).cast("long"),
    }
    if oversized_spans.isEmpty():
        return events.withColumns(unsplit_columns)
    # The partition ID is only a salt to spread duplicate events; their order does not matter.
    salted = events.withColumn("copy", F.spark_partition_id())
    events_to_split = lookup_join(
        salted, oversized_spans, span_keys, "left_semi", match_nulls=True
    )
    deduplicated = distinct_on(
        events_to_split.where("seq IS NOT NULL"),
        [*turn_keys, "seq"],
        [*_EVENT_COLUMNS[2:], "copy"],
    )
    with_counts = add_preceding_aggregates(
        deduplicated.union(events_to_split.where("seq IS NULL")),
        turn_keys,
        [*_EVENT_COLUMNS[1:], "copy"],
        {"opened": is_message},
    )
    message_index = F.greatest(F.col("opened") + is_message - 1, F.lit(0))
    split_events = with_counts.withColumns(
        {"own_turn": F.col("turn"), "slice": F.floor(message_index / size)}
    )
    unsplit_events = lookup_join(
        events, oversized_spans, span_keys, "left_anti", match_nulls=True
    ).withColumns(unsplit_columns)
    return unsplit_events.unionByName(split_events.drop("copy", "opened"))


def _build_part_metadata(events: DataFrame) -> DataFrame:
    """Return each part's index, the part count and the seq of the latest earlier-turn rewrite."""
    conversation_window = Window.partitionBy("conv_id")
    earlier_turns_window = conversation_window.orderBy("step").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events.groupBy(*_PART_KEY_COLUMNS)
        .agg(
            F.max(F.when(F.col("kind").isin(*_REWRITE_KINDS), F.col("seq"))).alias(
                "rewritten"
            )
        )
        .withColumn(
            "step", F.dense_rank().over(conversation_window.orderBy("span", "own_turn"))
        )
        .select(
            *_PART_KEY_COLUMNS,
            (
                F.row_number().over(conversation_window.orderBy(*_PART_KEY_COLUMNS[1:]))
                - 1
            ).alias("part"),
            F.count("*").over(conversation_window).alias("n_parts"),
            F.max("rewritten").over(earlier_turns_window).alias("fork"),
        )
    )


@dataclass
class _Message:
    begun: Any
    role: str = ""
    chunks: list[str] = field(default_factory=list)
    withdrawn: bool = False


def _replay_events(events: Iterable[tuple], fork_seq: Any) -> Iterator[tuple[str, str]]:
    """Apply sorted (turn, seq, kind, role, text) events and yield the final (role, text) pairs.

    `fork_seq` is the seq of the latest rewrite of any earlier turn.
    """
    for _, turn_events in groupby(events, itemgetter(0)):
        messages: list[_Message] = []
        last_seq = rewrite_seq = None
        for _, seq, kind, role, text in turn_events:
            if seq is not None and seq == last_seq:
                continue
            last_seq = seq
            if kind == "message" or not messages:
                messages.append(_Message(seq))
            if kind in _REWRITE_KINDS:
                messages[-1], rewrite_seq = _Message(seq, messages[-1].role), seq
            latest = messages[-1]
            latest.role = latest.role or role
            latest.chunks.append(text)
            latest.withdrawn |= kind == "delete"
        for message in messages:
            is_stale = (
                None not in (fork_seq, message.begun) and message.begun < fork_seq
            )
            if not (message.withdrawn or is_stale):
                yield message.role, "".join(message.chunks)
        fork_seq = max(
            (seq for seq in (fork_seq, rewrite_seq) if seq is not None), default=None
        )
