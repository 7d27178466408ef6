"""Render conversations as training text verified to parse back to the original turns. Uses only built-in functions.

    conversation = { turn_start role role_end text turn_end }

A field containing a control token could inject fake turns. To prevent this, each turn is rendered, parsed and
compared with its source at increasing escape levels until it round-trips. Safe text is never changed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_extract_all,
    repeat,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

VERBATIM, CONTROLS, EVERYTHING = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format with three turn delimiters, other reserved control tokens, and the role to compute loss on.

    Control tokens in a field are escaped by replacing their first character with a numeric reference such as `&#60;`.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    loss_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        suffix_chars = "".join(control[1:] for control in controls)
        has_prefix_conflict = sum(
            token.startswith(prefix) for token in controls for prefix in controls
        ) > len(controls)
        if (
            has_prefix_conflict
            or "&" in suffix_chars
            or set(self._leads) & set(f"&#;0123456789{suffix_chars}")
        ):
            raise ValueError(
                "control strings must be unable to overlap each other or an escape"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Escape a turn at the lowest level that round-trips, returning a struct of `role`, `text` and `level`."""

        def try_escape(level: int) -> Column:
            fields = {
                "role": self._escape(role, level),
                "text": self._escape(text, level),
                "level": lit(level),
            }
            parsed = self.parse(self.join(fields["role"], fields["text"]))
            round_trips = parsed == array(
                struct(role.alias("role"), text.alias("text"))
            )
            return when(
                round_trips,
                struct(*(field.alias(name) for name, field in fields.items())),
            )

        attempts = map(try_escape, (VERBATIM, CONTROLS, EVERYTHING))
        return coalesce(
            *attempts, raise_error("a fully escaped turn did not parse back")
        )

    def join(self, role: Column, text: Column) -> Column:
        """Format one turn from already escaped fields."""
        return concat(
            lit(self.turn_start), role, lit(self.role_end), text, lit(self.turn_end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of `(role, text)`. Return null if it does not match the grammar."""
        control_pattern = "|".join(rf"\Q{control}\E" for control in self._controls)

        def parse_turns(delimiters: Column, fields: Column) -> Column:
            n_turns = (size(delimiters) / 3).cast("int")
            is_ordered = array_join(delimiters, "") == repeat(
                self.join(lit(""), lit("")), n_turns
            )
            text_outside_turns = F.filter(
                fields, lambda field, index: (index % 3 == 0) & (field != "")
            )
            roles, texts = (
                F.filter(fields, _every_third_filter(offset)) for offset in (1, 2)
            )
            return when(
                is_ordered & (size(text_outside_turns) == 0),
                zip_with(roles, texts, self._read_turn),
            )

        tokens = array(
            regexp_extract_all(formatted, lit(control_pattern), 0),
            split(formatted, control_pattern),
        )
        # Transform a single-element array so that Spark tokenises once rather than at every reference.
        return transform(array(tokens), lambda pair: parse_turns(pair[0], pair[1]))[0]

    def unescape(self, field: Column) -> Column:
        for character in (*self._leads, "&"):
            field = replace(field, lit(_to_char_reference(character)), lit(character))
        return field

    def _read_turn(self, role: Column, text: Column) -> Column:
        return struct(
            self.unescape(role).alias("role"), self.unescape(text).alias("text")
        )

    def _escape(self, field: Column, level: int) -> Column:
        for target in {
            VERBATIM: (),
            CONTROLS: self._controls,
            EVERYTHING: ("&", *self._controls),
        }[level]:
            field = replace(
                field, lit(target), lit(_to_char_reference(target[0]) + target[1:])
            )
        return field

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _leads(self) -> list[str]:
        return sorted({control[:1] for control in self._controls})


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows into `(conv_id, part, formatted, loss_spans, n_escaped)`.

    `loss_spans` holds the zero-based `(start, length)`, in UTF-8 bytes, of each text from the template's loss role.
    By default, each conversation is one row with `part` 0. With `turns_per_part`, each range of that many turn numbers
    gets its own row, so no task has to hold a very large conversation; the parts concatenate to the same text.

    Rows are ordered by `turn` (nulls last), then role and text. Duplicate rows become repeated turns, a null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation. Invalid UTF-8 becomes U+FFFD.
    """
    role, text = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    rendered = turns.select("conv_id", part.alias("part"), "turn", role, text)
    rendered = rendered.withColumn("safe", template.render(col("role"), col("text")))

    formatted_turn = template.join(col("safe.role"), col("safe.text"))
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end = F.sum(octet_length(formatted_turn)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("safe.text")
    start = col("end") - len(template.turn_end.encode()) - length
    loss_span = when(
        col("role") == template.loss_role,
        struct(start.alias("start"), length.alias("length")),
    )
    sorted_turns = sort_array(
        collect_list(struct("end", formatted_turn.alias("whole")))
    )
    return (
        rendered.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["whole"], "").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
            count_if(col("safe.level") != VERBATIM).alias("n_escaped"),
        )
    )


def audit_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text, using only the output of `format_chats`."""

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            substring("data", span["start"] + 1, span["length"]).cast("string")
        )

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    # Explode a single-element array so that Spark casts the text to binary once rather than for every span.
    parsed = chats.withColumn(
        "data", explode(array(col("formatted").cast("binary")))
    ).select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        array_join(transform("loss_spans", extract_loss_text), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _every_third_filter(offset: int) -> Callable[[Column, Column], Column]:
    return lambda _, index: index % 3 == offset
