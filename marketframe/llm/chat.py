"""Formatting conversations for training, with built-in functions only.

A template declares the markup and a finite-state machine over roles. The machine's state is the
role that spoke last, so it recovers after a turn out of order and each fault is reported once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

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
    format_string,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from marketframe.operators.groups import transform_groups_with_skew
from marketframe.operators.ranking import with_position


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, the role, `role_end`, the text, `turn_end` and `separator`.

    Attributes:
        other_controls: Further strings that a text must not smuggle in.
        escape: The character that is put into control strings within texts, and is itself doubled.
        opening_roles: The transitions from the machine's start state.
        next_roles: The transitions from the state after each role.
        closing_roles: The accepting states.
        loss_roles: Whose texts the model is trained on.
        loss_on_end: Whether it is also trained on the end marks of those turns.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    opening_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    closing_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape in "".join(
            (*self.controls, self.role_end)
        ):
            raise ValueError(
                f"the escape must be one character that no mark has: {self.escape!r}"
            )
        if min(map(len, self.controls)) < 2 or not self.role_end:
            raise ValueError(
                "control strings need two characters or more, and role_end one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that occur in formatted text only where the template puts them."""
        return (self.turn_start, self.turn_end, *self.other_controls)

    def escaped(self, text: Column) -> Column:
        """The text with an escape after the first character of every control string."""
        openings = [
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self.controls
        ]
        pattern = "|".join([re.escape(self.escape), *openings])
        return regexp_replace(text, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """The inverse of `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def format_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into a header, body and footer each.

    Gives `conv_id`, the `segment` number from 0, `role`, `kind`, `text`, the `loss` flag and the
    turn's `fault`: null, `unknown_role`, `bad_opening`, `out_of_order` or `unfinished`. Faulty
    conversations are formatted in full, so that the caller decides about them.

    Rows are ordered by `turn`, nulls last, then by role and text. A null text or role is empty,
    a repeated row is another turn, and the rows with a null `conv_id` are one conversation.
    No rows give none, and other columns are ignored. A conversation too long for one task is
    sorted across the cluster.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    walked = transform_groups_with_skew(
        rows, ["conv_id"], _add_turn_state_local, _add_turn_state_distributed
    )

    role_end = lit(template.role_end)
    name = replace(
        template.escaped(col("role")),
        role_end,
        lit(template.escape + template.role_end),
    )
    is_trained = col("role").isin(*template.loss_roles)
    footer = lit(template.turn_end + template.separator)
    parts = (
        ("header", concat(lit(template.turn_start), name, role_end), lit(False)),
        ("body", template.escaped(col("text")), is_trained),
        ("footer", footer, is_trained & template.loss_on_end),
    )
    segments = [
        struct(
            (col("position") * len(parts) + number).alias("segment"),
            col("role"),
            lit(kind).alias("kind"),
            content.alias("text"),
            loss.alias("loss"),
        )
        for number, (kind, content, loss) in enumerate(parts)
    ]
    judged = walked.select(
        "conv_id", array(*segments).alias("parts"), _turn_validation_error(template)
    )
    return judged.select("conv_id", inline("parts"), "fault")


def render_conversations(segments: DataFrame) -> DataFrame:
    """One row per conversation: its `text`, its `segments` of text and loss, and `first_fault`.

    A row has to fit into memory: 1.8 GB of heap render and audit a conversation of 64 MB, but not
    one of 128 MB. Conversations that may be longer are consumed as segments instead.
    """
    gathered = segments.groupBy("conv_id").agg(
        sort_array(collect_list(struct("segment", "text", "loss"))).alias("segments"),
        min_by("fault", when(isnotnull("fault"), col("segment"))).alias("first_fault"),
    )
    text = array_join("segments.text", "").alias("text")
    return gathered.select("conv_id", text, "segments", "first_fault")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read the original `role` and `text` of each turn back from a formatted conversation."""
    start, role_end, end, escape = map(
        re.escape,
        (template.turn_start, template.role_end, template.turn_end, template.escape),
    )
    turn = lit(f"(?s){start}((?:{escape}.|(?!{role_end}).)*+){role_end}(.*?){end}")
    return zip_with(
        regexp_extract_all(formatted, turn, 1),
        regexp_extract_all(formatted, turn, 2),
        lambda role, text: struct(
            template.unescaped(role).alias("role"),
            template.unescaped(text).alias("text"),
        ),
    )


def audit_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Digests of what can be read back from rendered conversations, to compare with the source.

    `turns_sha256` covers role, line feed, text and line feed of each of the `n_turns`.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask.
    """
    trained = F.filter("segments", lambda segment: segment["loss"])["text"]
    read = rendered.withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "trained": template.unescaped(array_join(trained, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return read.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "first_fault",
    )


def _turn_validation_error(template: ChatTemplate) -> Column:
    role, state = col("role"), col("state")
    has_transition = lit(False)
    for previous, allowed in template.next_roles.items():
        has_transition |= (state == previous) & role.isin(*allowed)
    return (
        when(~role.isin(*template.next_roles), "unknown_role")
        .when(state.isNull() & ~role.isin(*template.opening_roles), "bad_opening")
        .when(state.isNotNull() & ~has_transition, "out_of_order")
        .when(col("is_last") & ~role.isin(*template.closing_roles), "unfinished")
        .alias("fault")
    )


def _add_turn_state_local(rows: DataFrame) -> DataFrame:
    """Give each turn its `position`, the `state` that it meets, and whether it `is_last`."""
    ordered = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return rows.select(
        "conv_id",
        "role",
        "text",
        (row_number().over(ordered).cast("long") - 1).alias("position"),
        lag("role").over(ordered).alias("state"),
        lead("role").over(ordered).isNull().alias("is_last"),
    )


def _add_turn_state_distributed(rows: DataFrame) -> DataFrame:
    """The same as `_walk_in_task`, without bringing a conversation together."""
    # In a struct a null id can be joined on.
    keyed = rows.withColumns(
        {"key": struct("conv_id"), "is_unnumbered": isnull("turn")}
    )
    placed = with_position(keyed, ["key"], ["is_unnumbered", "turn", "role", "text"])
    states = placed.selectExpr("key", "position + 1 AS position", "role AS state")
    return placed.join(states, ["key", "position"], "left").selectExpr(
        "conv_id",
        "role",
        "text",
        "position",
        "state",
        "position + 1 = group_size AS is_last",
    )
