"""Format conversations as training texts with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.expressions import let, slices, span, sanitized_text, exclusive_scan


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that mark a conversation's structure.

    Inside a text, a control string gets a backslash after its first character, and so does any form of it that
    already has backslashes there. All other text is left as it is, and the escape can always be undone.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    """The opening and closing message delimiters for each known role."""
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    """Delimiters for any other role: before the role name, between the name and the message, and after the message."""
    separator: str = "[NEXT]"
    """Separates turns that were merged into one message."""

    def __post_init__(self) -> None:
        reserved = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need a first character that occurs inside none of them, and no backslash"
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> list[str]:
        """Every control string."""
        return [
            self.begin,
            self.separator,
            *self.other_role,
            *(tag for pair in self.roles.values() for tag in pair),
        ]

    def escape(self, text: Column) -> Column:
        """The text with no control string left in it."""
        return F.regexp_replace(text, self._control_starts(backslashes="*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(
            text, rf"({self._control_starts(backslashes='+')})\\", "$1"
        )

    def opening(self, role: Column) -> Column:
        """Return the opening delimiter for a message with the given role."""
        prefix, infix, _ = self.other_role
        role_cases = (
            F.when(role == name, opening) for name, (opening, _) in self.roles.items()
        )
        return F.coalesce(
            *role_cases, F.concat(F.lit(prefix), self.escape(role), F.lit(infix))
        )

    def closing(self, role: Column) -> Column:
        """Return the closing delimiter for a message with the given role."""
        role_cases = (
            F.when(role == name, closing) for name, (_, closing) in self.roles.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other_role[-1]))

    def _control_starts(self, backslashes: str) -> str:
        """A pattern for the first character of a control string whose rest follows after some backslashes."""
        return "|".join(
            rf"{re.escape(first)}(?=\\{backslashes}{_regex_alternation(c[1:] for c in self.controls if c[0] == first)})"
            for first in sorted({control[0] for control in self.controls})
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    The result has `conv_id`, the `formatted` text, `n_messages` and `loss_spans`. Adjacent turns with the same role are
    merged into one message. The spans are the loss mask: the code point ranges of each `trained_role` text, excluding
    delimiters.

    Each conversation is collected into a single value, so it must fit in a task's memory. For larger conversations,
    `turns_per_part` splits by turn number into rows with a `part` column. Parts are formatted independently and
    together contain every turn.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input gives an empty result.
    """
    keys = {"conv_id": F.col("conv_id")}
    if turns_per_part:
        keys["part"] = F.expr(f"turn div {turns_per_part}")
    turn = F.struct(
        *aliased(
            unnumbered="turn IS NULL",
            turn="turn",
            role=sanitized_text("role"),
            text=sanitized_text("text"),
        )
    )
    collected = turns.groupBy(*aliased(**keys)).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    merged = collected.select(
        *keys,
        let(
            F.col("turns"), lambda ordered: _merge_adjacent_turns(ordered, template)
        ).alias("messages"),
    )

    def render(message: Column) -> Column:
        return F.concat(
            message["opening"],
            F.array_join(message["texts"], template.separator),
            message["closing"],
        )

    def get_loss_spans(message: Column, offset: Column) -> Column:
        base = len(template.begin) + offset + F.length(message["opening"])
        starts = exclusive_scan(
            F.transform(
                message["texts"], lambda text: F.length(text) + len(template.separator)
            )
        )
        spans = F.zip_with(
            message["texts"],
            starts,
            lambda text, pos: span(base + pos, base + pos + F.length(text)),
        )
        return F.when(message["role"] == trained_role, spans).otherwise(F.array())

    offsets = exclusive_scan(F.transform("rendered", lambda text: F.length(text)))
    return merged.withColumn("rendered", F.transform("messages", render)).select(
        *keys,
        *aliased(
            formatted=F.concat(F.lit(template.begin), F.array_join("rendered", "")),
            n_messages="size(messages)",
            loss_spans=F.flatten(F.zip_with("messages", offsets, get_loss_spans)),
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation into the `role` and `text` of each original turn, splitting merged messages."""
    prefix, infix, suffix = template.other_role
    open_re = _regex_alternation(
        [infix, *(opening for opening, _ in template.roles.values())]
    )
    close_re = _regex_alternation(
        [suffix, *(closing for _, closing in template.roles.values())]
    )

    def parse_message(message: Column, parts: Column) -> Column:
        role_cases = (
            F.when(message.startswith(opening), name)
            for name, (opening, _) in template.roles.items()
        )
        role = F.coalesce(
            *role_cases, template.unescape(F.substr(parts[0], F.lit(len(prefix) + 1)))
        )
        texts = F.split(parts[1], re.escape(template.separator))
        return F.transform(
            texts,
            lambda text: F.struct(*aliased(role=role, text=template.unescape(text))),
        )

    messages = F.array_remove(
        F.split(F.substr(formatted, F.lit(len(template.begin) + 1)), close_re), ""
    )
    return F.flatten(
        F.transform(
            messages,
            lambda msg: let(
                F.split(msg, open_re, 2), lambda parts: parse_message(msg, parts)
            ),
        )
    )


def trained_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the original, unescaped text for each span of a loss mask."""
    return F.transform(slices(formatted, loss_spans), template.unescape)


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and trained text parsed from formatted conversations.

    Compare them with digests of the source rows to verify that formatting neither lost nor added content.
    """
    formatted = F.col("formatted")
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(formatted, template),
            "trained": F.array_join(
                trained_texts(formatted, F.col("loss_spans"), template), ""
            ),
        }
    )
    return parsed.select(
        "conv_id",
        *aliased(
            n_turns="bigint(size(turns))",
            turns_sha256=r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)",
            loss_chars="bigint(length(trained))",
            loss_sha256="sha2(trained, 256)",
            formatted_chars="bigint(length(formatted))",
        ),
    )


def _merge_adjacent_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge adjacent turns with the same role into message structs of role, delimiters and escaped texts."""
    indices = F.sequence(F.lit(0), F.size(turns))
    boundaries = F.filter(
        indices,
        lambda i: ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"]),
    )

    def build_message(start: Column, end: Column) -> Column:
        role = turns[start]["role"]
        texts = F.transform(
            F.sequence(start, end - 1), lambda i: template.escape(turns[i]["text"])
        )
        return F.struct(
            *aliased(
                role=role,
                opening=template.opening(role),
                texts=texts,
                closing=template.closing(role),
            )
        )

    return let(
        boundaries,
        lambda b: F.zip_with(
            F.slice(b, 1, F.size(b) - 1), F.slice(b, 2, F.size(b)), build_message
        ),
    )


def _regex_alternation(strings: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"
