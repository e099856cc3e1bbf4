"""Normalise JSON chat records with mixed layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. A catalog
maps each fingerprint in the data to the first layout whose required paths are present. Layouts are
declarative and compile to Spark expressions, so new dataset formats need no new parsing code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tapstand.functions.columns import column, literal_array
from tapstand.llm.tables import with_lookup_columns

MAX_PATH_DEPTH = 4

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnSpec:
    """Defines a turn with a fixed ``role`` and text from ``path``, plus any text at ``addition``.

    An ``optional`` turn may be missing from the record and is omitted if its text is empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        paths = filter(None, [self.path, self.addition])
        text = concat_ws(
            "\n\n", *[nullif(_extract_text(record, p), lit("")) for p in paths]
        )
        turns = array(_turn(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListSpec:
    """Defines a turn per array element at ``path``. ``renamed`` maps roles to canonical names.

    ``text`` may traverse an array of parts, as in ``content[].text``, which are then concatenated.
    """

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = raw_role = _extract_text(message, self.role)
            for alias, canonical_role in self.renamed.items():
                role = when(raw_role == alias, canonical_role).otherwise(role)
            return _turn(role, _extract_text(message, self.text))

        return transform(_extract_array(record, self.path), parse_message)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

_SYSTEM_TURN = TurnSpec("system", "system", optional=True)

# Common layouts of chat and instruction datasets. The first matching layout is used.
LAYOUTS: Layouts = {
    "message_parts": [
        _SYSTEM_TURN,
        MessageListSpec("messages", "role", "content[].text"),
    ],
    "messages": [_SYSTEM_TURN, MessageListSpec("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "context"),
        TurnSpec("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ],
    "question": [
        _SYSTEM_TURN,
        TurnSpec("user", "question"),
        TurnSpec("assistant", "answer"),
    ],
}


def field_paths(record: Column) -> Column:
    """Return a variant's sorted, distinct field paths, up to ``MAX_PATH_DEPTH`` levels deep."""

    def collect_paths(value: Column, parent_path: Column, depth: int) -> Column:
        is_array = value.try_cast("array<variant>").isNotNull()
        elements = coalesce(value.try_cast("array<variant>"), array(value))
        prefix = concat(parent_path, when(is_array, "[].").otherwise("."))

        def visit_field(entry: Column) -> Column:
            path = concat(prefix, entry.key)
            child_paths = (
                [collect_paths(entry.value, path, depth - 1)] if depth > 1 else []
            )
            return concat(array(path), *child_paths)

        def visit_element(element: Column) -> Column:
            fields = map_entries(element.try_cast("map<string, variant>"))
            return coalesce(flatten(transform(fields, visit_field)), array())

        return array_distinct(flatten(transform(elements, visit_element)))

    paths = collect_paths(record, lit(""), MAX_PATH_DEPTH)
    return sort_array(transform(paths, lambda path: regexp_replace(path, r"^\.", "")))


def build_layout_catalog(
    df: DataFrame, record_col: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return one row per JSON schema ``fingerprint``, with ``paths``, ``n_records`` and ``layout``.

    The layout is null for unmatched schemas, which shows which layouts still need to be defined.
    """
    layout_expr = lit(None).cast("string")
    for name, specs in reversed(layouts.items()):
        required_paths = literal_array(path for spec in specs for path in spec.paths())
        layout_expr = when(
            size(array_except(required_paths, "paths")) == 0, name
        ).otherwise(layout_expr)
    parsed_df = df.select(try_parse_json(column(record_col)).alias("parsed"))
    paths_df = parsed_df.select(field_paths(col("parsed")).alias("paths"))
    counts_df = paths_df.groupBy("paths").agg(count("*").alias("n_records"))
    return counts_df.withColumns(
        {"fingerprint": xxhash64("paths"), "layout": layout_expr}
    )


def normalize_chats(
    df: DataFrame, record_col: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each JSON record's schema ``fingerprint``, ``layout`` and ``turns``.

    Turns are structs of ``role`` and ``text``, with empty strings for missing values. Field order
    and extra fields don't affect the layout. Null, malformed and unmatched records are kept, with
    null layout and turns. Existing columns with the same names are overwritten. Records are
    shuffled only if the catalog is too large to broadcast.

    Spark's JSON parser rejects strings longer than 20 million characters, so records containing
    them are also treated as malformed. Supply such text as an array of parts.
    """
    catalog_df = build_layout_catalog(df, record_col, layouts).select(
        "fingerprint", "layout"
    )
    parsed_df = df.withColumn("turns", try_parse_json(column(record_col)))
    fingerprinted_df = parsed_df.withColumn(
        "fingerprint", xxhash64(field_paths(col("turns")))
    )
    turns = lit(None).cast(_TURNS_SCHEMA)
    for name, specs in layouts.items():
        layout_turns = concat(*[spec.turns(col("turns")) for spec in specs])
        turns = when(col("layout") == name, layout_turns).otherwise(turns)
    return with_lookup_columns(
        fingerprinted_df, catalog_df, {"fingerprint": col("fingerprint")}
    ).withColumn("turns", turns)


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, accepting a plain string in place of an array of parts."""
    head, _, rest = path.partition("[].")
    plain_text = coalesce(try_variant_get(value, f"$.{head}", "string"), lit(""))
    if not rest:
        return plain_text
    parts = transform(
        _extract_array(value, head), lambda part: _extract_text(part, rest)
    )
    return coalesce(array_join(parts, ""), plain_text)
