"""Normalize JSON records in various prompt, instruction and message layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths, restricted to those used by a known
layout. It identifies the layout in one lookup, regardless of the number of layouts, and ignores
metadata fields.

This module uses only built-in Spark functions.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    inline,
    isnull,
    least,
    lit,
    map_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from panelcast.llm.expressions import bind_once, text_or_empty

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct. A null role or text becomes an empty string."""
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


def collect_ordered_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a ``turns`` array per conversation.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are
    kept, and rows with a null id form one conversation. Each conversation must fit in a single row.
    """
    sortable_turn = struct(
        isnull("turn"), "turn", make_turn(col("role"), col("text")).alias("canonical")
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn))["canonical"].alias("turns")
    )


@dataclass(frozen=True)
class FieldTurn:
    """A fixed-role turn whose text concatenates the strings at the given paths. Omitted if all are missing."""

    role: str
    texts: tuple[str, ...]

    def paths(self) -> list[str]:
        return list(self.texts)

    def turns(self, record: Column) -> Column:
        def build_turns(strings: Column) -> Column:
            text = array_join(array_remove(strings, ""), "\n\n")
            return array_repeat(
                make_turn(lit(self.role), text), least(size(strings), lit(1))
            )

        return bind_once(
            array_compact(F.array(*[_get_string(record, path) for path in self.texts])),
            build_turns,
        )


@dataclass(frozen=True)
class MessageList:
    """An array with one turn per element, described by role and text paths and optional role aliases."""

    array: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.array}[].{path}" for path in (self.role, self.text)]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string(message, self.role)
            return make_turn(
                coalesce(_map_lookup(self.aliases, role), role),
                _get_string(message, self.text),
            )

        return transform(_get_array(record, self.array), to_turn)


@dataclass(frozen=True)
class Layout:
    """A record layout, defined by its parts in turn order and its optional paths.

    In a path, ``.`` accesses a field of an object and ``[].`` a field of each object in an array.
    """

    name: str
    parts: tuple[FieldTurn | MessageList, ...]
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        return concat(*[part.turns(record) for part in self.parts])

    def path_sets(self) -> Iterator[set[str]]:
        """Yield every set of paths that a record in this layout can have, including parent paths."""
        required = {path for part in self.parts for path in part.paths()} - set(
            self.optional
        )
        for n_optional in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, n_optional):
                paths = {*required, *optional_paths}
                yield paths | {
                    path[: sep.start()]
                    for path in paths
                    for sep in re.finditer(r"(\[])?\.", path)
                }


_SYSTEM_FIELD = FieldTurn(SYSTEM, ("system",))
# Common layouts of public chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_FIELD, MessageList("messages", "role", "content")),
        ("system",),
    ),
    Layout(
        "message_parts",
        (_SYSTEM_FIELD, MessageList("messages", "role", "content[].text")),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_FIELD,
            MessageList(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_FIELD,
            FieldTurn(USER, ("instruction", "input")),
            FieldTurn(ASSISTANT, ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_FIELD,
            FieldTurn(USER, ("prompt",)),
            FieldTurn(ASSISTANT, ("completion",)),
        ),
        ("system",),
    ),
    Layout(
        "response",
        (
            _SYSTEM_FIELD,
            FieldTurn(USER, ("prompt",)),
            FieldTurn(ASSISTANT, ("response",)),
        ),
        ("system",),
    ),
    Layout(
        "question",
        (FieldTurn(USER, ("context", "question")), FieldTurn(ASSISTANT, ("answer",))),
        ("context",),
    ),
)


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role and text) columns.

    Existing columns with these names are replaced. Null, malformed and unrecognized records are kept
    with a null layout and null turns; count them by fingerprint to find missing layouts. Each row is
    converted in full, independently of other rows.
    """
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if (
                existing := layout_by_fingerprint.setdefault(
                    _schema_fingerprint(paths), layout.name
                )
            ) != layout.name:
                raise ValueError(
                    f"the layouts {existing} and {layout.name} both fit the paths {sorted(paths)}"
                )
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    max_depth = 1 + max(path.count(".") for path in known_paths)

    def normalize_record(record: Column) -> Column:
        def apply_layout(fingerprint: Column) -> Column:
            layout_name = _map_lookup(layout_by_fingerprint, fingerprint)
            branches = [
                when(layout_name == layout.name, layout.turns(record))
                for layout in layouts
            ]
            return struct(
                fingerprint.alias("fingerprint"),
                layout_name.alias("layout"),
                coalesce(*branches).alias("turns"),
            )

        paths = array_intersect(
            lit(known_paths), _field_paths(record, lit(""), max_depth)
        )
        return bind_once(sha2(array_join(paths, "\n"), 256), apply_layout)

    normalized = transform(F.array(try_parse_json("record")), normalize_record)
    return records.drop("fingerprint", "layout", "turns").select(
        "*", inline(normalized)
    )


def _schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return a variant's field paths, up to ``depth`` levels deep. Non-object values give an empty array."""

    def get_entry_paths(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)

        def get_nested_paths(elements: Column) -> Column:
            child_prefix = concat(path, when(isnull(elements), ".").otherwise("[]."))
            children = coalesce(elements, F.array(entry["value"]))
            return flatten(
                transform(
                    children, lambda child: _field_paths(child, child_prefix, depth - 1)
                )
            )

        return concat(
            F.array(path),
            bind_once(
                try_variant_get(entry["value"], "$", "array<variant>"), get_nested_paths
            ),
        )

    entries = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    return coalesce(flatten(transform(entries, get_entry_paths)), F.array())


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_string(value: Column, path: str) -> Column:
    """Extract the string at ``path``. For an array path, concatenate the elements or fall back to a plain string."""
    head, _, subpath = path.partition("[].")
    scalar = try_variant_get(value, f"$.{head}", "string")
    if not subpath:
        return scalar
    return coalesce(
        array_join(
            transform(_get_array(value, head), lambda part: _get_string(part, subpath)),
            "",
        ),
        scalar,
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return create_map(*[lit(item) for pair in mapping.items() for item in pair]).cast(
        "map<string,string>"
    )[key]
