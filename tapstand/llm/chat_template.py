"""Format canonical chat turns as training text with a loss mask, and parse that text back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from tapstand.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Inside roles and texts, these delimiters and the ``reserved`` strings are escaped with a
    backslash after their first character, so that content cannot inject a turn. An already escaped
    string gets one more backslash, which makes escaping reversible. All other content is
    unchanged.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that is nowhere inside one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, "(" + self._first_characters(r"\\++") + r")\\", "$1"
        )

    def _first_characters(self, backslashes: str) -> str:
        """Build a regex for a control string's first character when ``backslashes`` follow it."""
        tails = {}
        for control in self.controls:
            tails.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
        return "|".join(
            f"{c}(?={backslashes}(?:{'|'.join(rest)}))" for c, rest in tails.items()
        )


def format_chats(
    df: DataFrame, turns: str = "turns", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``formatted`` text of each list of turns, and its loss mask as ``loss_spans``.

    Each span holds the zero-based ``start`` and ``length``, in code points, of a trained turn's
    text. Null roles and texts are treated as empty. An empty list gives empty text, and a null list
    gives nulls. Existing columns with the same names are replaced. No shuffle is needed.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[n], lit(""))) for n in ("role", "text")
        )
        header = concat(lit(template.opening), role, lit(template.separator))
        is_trained = turn.role.isin(*template.trained_roles)
        return struct(
            header.alias("head"), text.alias("body"), is_trained.alias("is_trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.is_trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(
            (start + length + len(template.closing)).alias("end"), spans.alias("spans")
        )

    rendered = transform(column(turns), render_turn)
    segments = transform(
        rendered, lambda t: concat(t.head, t.body, lit(template.closing))
    )
    acc_type = "struct<end: int, spans: array<struct<start: int, length: int>>>"
    spans = aggregate(
        rendered, struct(lit(0), array()).cast(acc_type), accumulate_spans
    ).spans
    return df.withColumns({"formatted": array_join(segments, ""), "loss_spans": spans})


def parse_chat(
    formatted: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text back into a list of turns."""

    def split_role_and_text(segment: Column) -> Column:
        content = substr(segment, lit(len(template.opening) + 1))
        return transform(
            split(content, re.escape(template.separator), 2), template.unescape
        )

    segments = array_remove(split(column(formatted), re.escape(template.closing)), "")
    return transform(
        transform(segments, split_role_and_text),
        lambda turn: struct(get(turn, 0).alias("role"), get(turn, 1).alias("text")),
    )


def extract_loss_span_texts(
    formatted: ColumnOrName,
    spans: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substr(column(formatted), span.start + 1, span["length"])
        )

    return transform(column(spans), extract_span)
