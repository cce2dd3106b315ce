"""Turning conversations into training text with a loss mask, using built-in functions only.

A finite-state machine over the roles checks the order of turns. So that no conversation has to fit
one task, turns are cut into parts. Each part is run from every state, and only those small
outcomes are chained per conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from touchline.llm.corpus import text_or_empty
from touchline.operators.sequences import Sequences
from touchline.session import apply_runtime_defaults

_REJECTED_STATE = -1


@dataclass(frozen=True)
class TurnOrder:
    """A state machine: for each state, where each allowed role leads. It starts in the first."""

    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]

    def number(self, state: str) -> int:
        """The number by which `step` knows a state."""
        return list(self.transitions).index(state)

    def step(self, state: Column, role: Column) -> Column:
        """The state after a turn. A role that is not allowed rejects the conversation for good."""
        following = when(state == _REJECTED_STATE, _REJECTED_STATE)
        for name, moves in self.transitions.items():
            for allowed, target in moves.items():
                move = (state == self.number(name)) & (role == allowed)
                following = following.when(move, self.number(target))
        return following.otherwise(_REJECTED_STATE)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `begin`, role, `separator`, text, `end`.

    Inside roles and texts the n-th `reserved` string becomes `&n;` and an ampersand `&0;`, so no
    text can pass for a marker. The texts of `loss_roles` are under the loss mask, and with
    `loss_on_end` so is the marker that ends them.
    """

    begin: str
    separator: str
    end: str
    reserved: tuple[str, ...]
    order: TurnOrder
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&;]*[^&;\d][^&;]*", string) for string in self.reserved
        ):
            raise ValueError(
                "A reserved string may not be a number, nor hold '&' or ';'."
            )
        for marker in (self.begin, self.separator, self.end):
            if not any(string in marker for string in self.reserved):
                raise ValueError(f"The marker {marker!r} holds no reserved string.")
            if any(marker.endswith(marker[:n]) for n in range(1, len(marker))):
                raise ValueError(
                    f"The marker {marker!r} ends as it begins, which is ambiguous."
                )

    def escape(self, text: Column) -> Column:
        """The text without any reserved string."""
        for number, string in enumerate(("&", *self.reserved)):
            text = replace(text, lit(string), lit(f"&{number};"))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        for number, string in reversed(list(enumerate(("&", *self.reserved)))):
            text = replace(text, lit(f"&{number};"), lit(string))
        return text

    def segments(self, turn: Column) -> Column:
        """A turn's header, body and end marker, each as `text` with its `loss` flag."""
        learned = turn["role"].isin(list(self.loss_roles))
        header = concat(lit(self.begin), self.escape(turn["role"]), lit(self.separator))
        segments = (
            (header, lit(False)),
            (self.escape(turn["text"]), learned),
            (lit(self.end), learned & lit(self.loss_on_end)),
        )
        return array(
            *(struct(t.alias("text"), loss.alias("loss")) for t, loss in segments)
        )

    def parse(self, formatted: Column) -> Column:
        """The `role` and `text` of every turn of a formatted text, as they were given."""
        written = F.filter(
            split(formatted, re.escape(self.end)), lambda turn: turn != ""
        )
        fields = transform(
            written,
            lambda turn: split(
                substr(turn, lit(len(self.begin) + 1)), re.escape(self.separator), 2
            ),
        )
        return transform(
            fields,
            lambda pair: struct(
                self.unescape(pair[0]).alias("role"),
                self.unescape(pair[1]).alias("text"),
            ),
        )


# An optional system turn, then user and assistant in alternation, the assistant last.
ALTERNATING_TURN_ORDER = TurnOrder(
    transitions={
        "start": {"system": "primed", "user": "asked"},
        "primed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("answered",),
)

DEFAULT_TEMPLATE = ChatTemplate(
    begin="<s><|",
    separator="|>\n",
    end="</s>",
    reserved=("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"),
    order=ALTERNATING_TURN_ORDER,
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`: one row per conversation and `part`.

    `segments` holds the pieces of text with their loss flags, and `formatted` joins them. Parts
    count from 0, and most conversations have only that one. `valid` says whether the whole
    conversation follows the template's order, and `first_fault` is the place, from 1, of the first
    turn that does not; it is null if the conversation merely stops early. Invalid conversations
    are formatted too, and left to the caller.

    Turns are ordered by `turn`, null last, and ties by role and text. Repeated rows are repeated
    turns. A null role or text is empty, and rows without `conv_id` form one conversation.
    """
    apply_runtime_defaults(turns.sparkSession)
    rows = turns.select(
        struct("conv_id").alias("key"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    ordered = Sequences.of(
        rows, ["key"], [asc_nulls_last("turn"), "role", "text"]
    ).rows()
    parts = ordered.groupBy(
        "key", expr(f"(position - 1) div {turns_per_part} AS part")
    ).agg(sort_array(collect_list(struct("position", "role", "text"))).alias("turns"))
    return (
        parts.join(_validate_turn_order(parts, template.order), "key")
        .withColumn("segments", flatten(transform("turns", template.segments)))
        .withColumn("formatted", array_join("segments.text", ""))
        .select("key.conv_id", "part", "valid", "first_fault", "segments", "formatted")
    )


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Digests of what the output of `format_chats` holds, to prove that nothing was lost.

    Per conversation: the turns parsed from the formatted text (`n_turns`, and `turns_sha256` over
    role and text, each followed by a line break), the unescaped text under the loss mask
    (`loss_chars`, `loss_sha256`) and `formatted_chars`. SHA-256 cannot be taken in parts, so
    unlike the formatting this needs each conversation to fit one row.
    """
    learned = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = formatted.withColumn("turns", template.parse(col("formatted")))
    listed = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    part = struct(
        "part",
        array_join(listed, "").alias("listed"),
        template.unescape(array_join(learned, "")).alias("learned"),
    )
    whole = parsed.groupBy("conv_id", "valid", "first_fault").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("formatted")).alias("formatted_chars"),
        sort_array(collect_list(part)).alias("parts"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.listed", ""), 256).alias("turns_sha256"),
        length(array_join("parts.learned", "")).cast("bigint").alias("loss_chars"),
        sha2(array_join("parts.learned", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "first_fault",
    )


def _validate_turn_order(parts: DataFrame, order: TurnOrder) -> DataFrame:
    def run(state: Column, fault: Column) -> Column:
        return struct(state.alias("state"), fault.cast("bigint").alias("fault"))

    def take_turn(so_far: Column, turn: Column) -> Column:
        state = order.step(so_far["state"], turn["role"])
        return run(
            state,
            coalesce(so_far["fault"], when(state == _REJECTED_STATE, turn["position"])),
        )

    def take_part(so_far: Column, part: Column) -> Column:
        return coalesce(get(part["outcomes"], so_far["state"]), so_far)

    outcomes = transform(
        lit(list(range(len(order.transitions)))),
        lambda state: aggregate("turns", run(state, lit(None)), take_turn),
    )
    in_order = sort_array(collect_list(struct("part", outcomes.alias("outcomes"))))
    ends = parts.groupBy("key").agg(
        aggregate(in_order, run(lit(0), lit(None)), take_part).alias("end")
    )
    valid = col("end.state").isin([order.number(state) for state in order.accepting])
    return ends.select(
        "key", valid.alias("valid"), col("end.fault").alias("first_fault")
    )
