"""Render canonical turns as a single training text with a loss mask, and parse it back into turns.

This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from panelcast.llm.chat_layouts import ASSISTANT, make_turn
from panelcast.llm.expressions import bind_once, prefix_sums, substrings


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash after
    their first character. Occurrences that already have backslashes there get one more, so escaping
    is reversible and leaves all other text unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        all_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self._controls
        )
        if (
            not all_bracketed
            or len({self.turn_start, self.role_end, self.turn_end}) < 3
        ):
            raise ValueError(
                "markers must differ, and each control string needs brackets at its ends and none inside"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _places(self, infix: str) -> str:
        return "|".join(
            rf"(?<=\{token[0]}){infix}(?=\\*+\Q{token[1:]}\E)"
            for token in self._controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, rf"[<\[](?:{self._places('')})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, "([<\\[])(?:" + self._places(r"\\") + ")", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and the ``loss_spans`` of assistant texts, in code points."""

        def render_turn(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
            )
            return array(
                concat(lit(self.turn_start), role, lit(self.role_end)),
                text,
                lit(self.turn_end),
            )

        def build_loss_spans(end_offsets: Column) -> Column:
            def build_span(turn: Column, index: Column) -> Column:
                start = end_offsets[3 * index].alias("start")
                end = end_offsets[3 * index + 1].alias("end")
                return when(turn["role"] == ASSISTANT, struct(start, end))

            return array_compact(transform(turns, build_span))

        def assemble(segments: Column) -> Column:
            spans = bind_once(
                prefix_sums(transform(segments, length)), build_loss_spans
            )
            return struct(
                array_join(segments, "").alias("formatted"), spans.alias("loss_spans")
            )

        return bind_once(flatten(transform(turns, render_turn)), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(segment: Column) -> Column:
            body = substr(segment, lit(len(self.turn_start) + 1))
            return make_turn(
                *[
                    self.unescape(substring_index(body, self.role_end, side))
                    for side in (1, -1)
                ]
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return transform(substrings(formatted, loss_spans), self.unescape)


def with_formatted_text(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``turns`` into ``formatted`` and ``loss_spans`` columns, replacing any with those names.

    An empty array gives an empty string, and null ``turns`` gives nulls. A null role or text is treated
    as empty, and an empty assistant response still gets a span. Each row is rendered in full,
    independently of other rows.
    """
    rendered = inline(array(template.render(col("turns"))))
    return conversations.drop("formatted", "loss_spans").select("*", rendered)
