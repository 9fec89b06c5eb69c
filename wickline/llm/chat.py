"""Chat formatting from a declarative template, with a state machine that validates turn order.

A conversation too long for one task is split into consecutive chunks (the ``stretch`` column). Each
chunk is formatted in parts of at most ``TURNS_PER_PART`` turns, regardless of turn numbering. For
each part, the state machine is run from every state. The resulting state maps are composed in
order, first within a chunk and then across chunks, which validates the whole conversation without
collecting its turns in one task.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.expressions import let, or_empty
from wickline.llm.workers import ship_package
from wickline.operators.segments import SEGMENT_COLUMN, SeriesOrder, split_series

TURNS_PER_PART = 256

_REJECT_STATE = -1
_CHUNK_KEYS = "conversation", "stretch"
_ROLE_ORDER_COLUMNS = "unnumbered", "turn", "role"
# Chunk boundaries are sent to every task, so they only include a text prefix of this length. The
# prefix is used solely to assign rows to chunks.
_CUT_CHARACTERS = 256
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid_order boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening + label + separator + text + closing``.

    ``labels`` maps known roles to their labels; any other role is rendered as ``?`` followed by its
    URL-encoded name. The loss mask covers only the text of ``loss_roles``. ``transitions`` maps
    each state to its allowed roles and their next states. The first state is the start state.

    In turn text, a backslash is escaped as ``\\e`` and the n-th entry of ``controls`` as a backslash
    followed by the digit n. Escaped text contains no control strings and round-trips exactly.
    """

    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]
    labels: Mapping[str, str]
    loss_roles: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]

    def __post_init__(self) -> None:
        is_ambiguous = any(
            token[0] in "e0123456789" or "\\" in token for token in self.controls
        )
        if len(self.controls) > 10 or is_ambiguous:
            raise ValueError("control strings must not be mistakable for escapes")
        overlaps = any(
            self.closing.endswith(self.closing[:n]) for n in range(1, len(self.closing))
        )
        if overlaps or not any(control in self.closing for control in self.controls):
            raise ValueError(
                "the closing mark must hold a control string and not overlap itself"
            )

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and closing delimiter as ``text, loss`` structs."""
        label = F.coalesce(
            _lookup(self.labels, role), F.concat(F.lit("?"), F.url_encode(role))
        )
        pairs = (
            (F.concat(F.lit(self.opening), label, F.lit(self.separator)), F.lit(False)),
            (self.escape(text), role.isin(*self.loss_roles)),
            (F.lit(self.closing), F.lit(False)),
        )
        return F.array(
            *(
                F.struct(value.alias("text"), loss.alias("loss"))
                for value, loss in pairs
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, one per turn."""
        roles = {label: role for role, label in self.labels.items()}

        def parse_turn(fields: Column) -> Column:
            label = F.substr(fields[0], F.lit(len(self.opening) + 1))
            role = F.coalesce(
                _lookup(roles, label), F.url_decode(F.substr(label, F.lit(2)))
            )
            return F.struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        raw_turns = F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), "")
        separator_regex = rf"(?<=[\s\S]{{{len(self.opening)}}})\Q{self.separator}\E"
        return F.transform(
            raw_turns, lambda turn: let(F.split(turn, separator_regex, 2), parse_turn)
        )

    def state_map(self, roles: Column) -> Column:
        """Map each state index to the state reached after ``roles``, or -1 if they are rejected."""
        states = list(self.transitions)
        transition_table = {
            f"{states.index(state)} {role}": states.index(target)
            for state, allowed in self.transitions.items()
            for role, target in allowed.items()
        }

        def step(state: Column, role: Column) -> Column:
            return F.coalesce(
                _lookup(transition_table, F.concat_ws(" ", state, role)),
                F.lit(_REJECT_STATE),
            )

        return F.array(
            *(F.aggregate(roles, F.lit(start), step) for start in range(len(states)))
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("\\", r"\e"),
            *((control, f"\\{n}") for n, control in enumerate(self.controls)),
        ]


HEADED_TURNS = ChatTemplate(
    opening="### ",
    separator=": ",
    closing="</turn>\n",
    controls=("###", "</turn>"),
    labels={
        "system": "System",
        "user": "User",
        "assistant": "Assistant",
        "tool": "Tool",
    },
    loss_roles=("assistant",),
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = HEADED_TURNS
) -> DataFrame:
    """Format turns into rows of ``conv_id, part, n_parts, segments, text, valid_order``.

    Concatenating a conversation's parts in order gives its full text. Conversations with an invalid
    turn order are still formatted, but flagged. Null texts and roles are treated as empty strings,
    and rows with a null id form one conversation. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows are kept as separate turns. Text is never truncated. Other
    columns are ignored, and empty input gives an empty result.
    """
    chunked_df = _assign_chunks(turns_df)
    segments = F.flatten(
        F.transform("turns", lambda t: template.segments(t["role"], t["text"]))
    )
    parts_df = _group_into_parts(chunked_df, *_ROLE_ORDER_COLUMNS, "text").withColumn(
        "segments", segments
    )
    text = F.concat_ws("", "segments.text").alias("text")
    # The parts are already partitioned by chunk, so this join does not shuffle them again.
    joined_df = parts_df.join(
        _validate_role_order(chunked_df, template), list(_CHUNK_KEYS)
    )
    return joined_df.select(
        "conversation.conv_id", "part", "n_parts", "segments", text, "valid_order"
    )


def digest_conversations(
    parts_df: DataFrame, template: ChatTemplate = HEADED_TURNS
) -> DataFrame:
    """Parse formatted conversations, and hash their turns and the text covered by the loss mask.

    Single-part conversations are hashed map-side, so their text is not shuffled. Longer ones must
    be hashed in order, so their parts are streamed through a single task, one at a time.
    """
    ship_package(parts_df.sparkSession)
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = parts_df.withColumn("turns", template.parse(F.col("text"))).select(
        F.col("conv_id").cast("long"),
        "part",
        (F.col("n_parts") == 1).alias("hashed"),
        "valid_order",
        F.size(turns).alias("n_turns"),
        F.length("text").alias("n_chars"),
        F.concat_ws("", lines).alias("spoken"),
        F.concat_ws(
            "", F.transform(loss_texts, lambda text: template.unescape(text))
        ).alias("learned"),
    )
    prehashed_df = parsed_df.withColumn("loss_chars", F.length("learned")).withColumns(
        {
            name: F.when(F.col("hashed"), F.sha2(name, 256)).otherwise(F.col(name))
            for name in ("spoken", "learned")
        }
    )
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(_digest_batches, _DIGEST_SCHEMA)


def _assign_chunks(turns_df: DataFrame) -> DataFrame:
    """Add a non-null ``conversation`` key and a chunk id (``stretch``) to each turn."""
    df = turns_df.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        or_empty("role").alias("role"),
        F.make_valid_utf8(or_empty("text")).alias("text"),
    ).withColumn("lead", F.substring("text", 1, _CUT_CHARACTERS))
    chunked = split_series(
        df, SeriesOrder(("conv_id",), ("turn", "role", "lead")), before=0, after=0
    )
    return chunked.rows.withColumns(
        {
            "conversation": F.struct("conv_id"),
            "stretch": F.col(SEGMENT_COLUMN).cast("long"),
        }
    )


def _group_into_parts(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return one row per ``part`` of each chunk, with ``turns`` as sorted ``order_cols`` structs."""
    position = (
        F.row_number().over(Window.partitionBy(*_CHUNK_KEYS).orderBy(*order_cols)) - 1
    )
    part = F.shiftleft("stretch", 32) + F.floor(position / TURNS_PER_PART)
    by_part = df.withColumn("part", part).groupBy(*_CHUNK_KEYS, "part")
    return by_part.agg(_collect_sorted(*order_cols).alias("turns"))


def _validate_role_order(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per chunk, with its conversation's ``n_parts`` and ``valid_order`` flag."""

    def compose(acc: Column, next_map: Column) -> Column:
        return F.transform(
            acc, lambda state: F.coalesce(F.get(next_map, state), F.lit(_REJECT_STATE))
        )

    def compose_in_order(order_col: str) -> Column:
        identity = F.lit(list(range(len(template.transitions))))
        return F.aggregate(
            _collect_sorted(order_col, "states")["states"], identity, compose
        )

    parts_df = _group_into_parts(df, *_ROLE_ORDER_COLUMNS)
    parts_df = parts_df.withColumn("states", template.state_map(F.col("turns.role")))
    chunks_df = parts_df.groupBy(*_CHUNK_KEYS).agg(
        F.count("*").alias("n_parts"), compose_in_order("part").alias("states")
    )
    conversations_df = chunks_df.groupBy("conversation").agg(
        F.collect_list("stretch").alias("stretches"),
        F.sum("n_parts").alias("n_parts"),
        (compose_in_order("stretch")[0] != _REJECT_STATE).alias("valid_order"),
    )
    return conversations_df.withColumn("stretch", F.explode("stretches")).drop(
        "stretches"
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(group)
        for _, group in groupby(parts, itemgetter("conv_id"))
    )
    for records in batched(digests, 4096):
        batch = pa.RecordBatch.from_pylist(list(records))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["spoken"].encode())
        loss_hash.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["n_chars"]
    return {
        "conv_id": part["conv_id"],
        "n_turns": n_turns,
        "turns_sha256": part["spoken"] if part["hashed"] else turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": part["learned"] if part["hashed"] else loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid_order": part["valid_order"],
    }


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _lookup(mapping: Mapping, key: Column) -> Column:
    entries = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*entries), key)
