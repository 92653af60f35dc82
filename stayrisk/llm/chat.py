"""Spark expressions that format chat turns as training text with a loss mask and parse that text back into turns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import nulls_last, store, text_or_empty
from stayrisk.llm.skew import skew_join
from stayrisk.operators.ordering import with_position_from_slices, with_slices

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<offset: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat layout: ``begin``, then per message ``role_open``, role, ``role_close``, ``separator``-joined texts, ``end``.

    The markers (stripped of surrounding whitespace) and the ``reserved`` strings are *control strings*. Within a role
    or text, they are escaped with a backslash after the first character: ``</s>`` becomes ``<\\/s>``. Strings that
    already look escaped get an extra backslash, so escaping is reversible and leaves all other backslashes unchanged.
    """

    begin: str = "<s>"
    role_open: str = "<|"
    role_close: str = "|>\n"
    separator: str = "\n<|more|>\n"
    end: str = "</s>\n"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.control_strings:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} needs two characters, no backslash, and an end unlike its start"
                )

    @property
    def control_strings(self) -> list[str]:
        """The strings that must be escaped within a role or text."""
        markers = [
            self.role_open,
            self.role_close,
            self.separator,
            self.end,
            *self.reserved,
        ]
        return [
            marker.strip() for marker in ([self.begin] if self.begin else []) + markers
        ]

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._control_starts(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, self._control_starts() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, splitting merged turns."""

        def parse_message(message: Column) -> Column:
            role_and_body = F.split(
                F.substr(message, F.lit(len(self.role_open) + 1)),
                _escape_regex(self.role_close),
                2,
            )
            role = self.unescape(role_and_body[0]).alias("role")
            texts = F.split(role_and_body[1], _escape_regex(self.separator))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        messages = F.split(
            F.substr(formatted, F.lit(len(self.begin) + 1)), _escape_regex(self.end)
        )
        return F.flatten(F.transform(F.array_remove(messages, ""), parse_message))

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
        pieces = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["offset"] + 1, span["length"]),
        )
        return F.array_join(F.transform(pieces, lambda piece: self.unescape(piece)), "")

    def _control_starts(self) -> str:
        """Build a regex matching the first character of any control string, ignoring embedded backslashes."""
        patterns = (
            _escape_regex(control[0])
            + "(?="
            + "".join(r"\\*+" + _escape_regex(character) for character in control[1:])
            + ")"
            for control in self.control_strings
        )
        return f"({'|'.join(patterns)})"


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, max_turns: int = 1024
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows, merging adjacent same-role turns into one message.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_messages``, the formatted ``text`` and its ``loss_spans``: the
    0-based ``offset`` and ``length``, in code points, of each text from a trained role. Each conversation produces one
    row unless it exceeds ``max_turns``, in which case it is split into consecutive parts formatted by different tasks.

    Null roles and texts are treated as empty, and null IDs form one conversation. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept. Other columns are ignored. Empty input returns no rows.
    """
    fields = (
        nulls_last("turn").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"), F.struct(*fields).alias("turn")
    )
    merged = (
        _split_conversations(keyed_turns, max_turns)
        .groupBy("conversation", "part", "n_parts")
        .agg(
            _merge_adjacent_turns(F.sort_array(F.collect_list("turn"))).alias(
                "messages"
            )
        )
        .withColumn(
            "pieces",
            F.flatten(
                F.transform(
                    "messages", lambda message: _message_segments(message, template)
                )
            ),
        )
    )
    return merged.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        F.size("messages").cast("bigint").alias("n_messages"),
        F.concat(
            F.lit(template.begin),
            F.array_join(F.transform("pieces", _render_segment), ""),
        ).alias("text"),
        _loss_spans(F.col("pieces"), len(template.begin)).alias("loss_spans"),
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, numbering a long conversation's turns without shuffling them to a single task."""
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    oversized_counts = store(
        turns.groupBy("conversation").count().filter(F.col("count") > max_turns)
    )
    if oversized_counts.isEmpty():
        return turns.withColumns(single_part_columns)
    with_counts = skew_join(
        turns, oversized_counts, ["conversation"], "count", F.col("turn"), "left"
    )
    sliced = with_slices(
        store(with_counts.filter(F.col("count").isNotNull())), F.col("turn.turn")
    )
    split_turns = with_position_from_slices(
        sliced, ["conversation"], F.col("turn"), "position"
    ).select(
        *turns.columns,
        F.floor(F.col("position") / max_turns).alias("part"),
        F.ceil(F.col("count") / max_turns).alias("n_parts"),
    )
    return (
        with_counts.filter(F.col("count").isNull())
        .drop("count")
        .withColumns(single_part_columns)
        .unionByName(split_turns)
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        merged_message = last.withField(
            "texts", F.array_append(last["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        return F.when(
            last["role"] == turn["role"],
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), merged_message),
        ).otherwise(F.array_append(messages, new_message))

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _message_segments(message: Column, template: ChatTemplate) -> Column:
    """Build one segment per text in a message: the escaped ``body`` with its ``before`` and ``after`` markers."""
    header = F.concat(
        F.lit(template.role_open),
        template.escape(message["role"]),
        F.lit(template.role_close),
    )
    return F.transform(
        message["texts"],
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(template.separator).alias("before"),
            template.escape(text).alias("body"),
            F.when(index == F.size(message["texts"]) - 1, template.end)
            .otherwise("")
            .alias("after"),
            message["role"].isin(*template.trained_roles).alias("trained"),
        ),
    )


def _render_segment(piece: Column) -> Column:
    return F.concat(piece["before"], piece["body"], piece["after"])


def _loss_spans(segments: Column, start_offset: int) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        offset = acc["offset"] + F.length(segment["before"])
        span = F.struct(
            offset.alias("offset"), F.length(segment["body"]).alias("length")
        )
        spans = F.when(
            segment["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct(
            (acc["offset"] + F.length(_render_segment(segment))).alias("offset"),
            spans.alias("spans"),
        )

    initial = F.struct(
        F.lit(start_offset).alias("offset"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
