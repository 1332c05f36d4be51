"""Classes for declaring a dimensional model.

Loads, checks and repairs all read these declarations, so a constraint such as a natural key or a
length limit is defined once and applied everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

ARRIVAL = "arrival_no"


@dataclass(frozen=True)
class SourceColumn:
    """A text column in the flat source records, with its target type or length limit."""

    name: str
    type: DataType = StringType()
    limit: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)

    @property
    def is_checked(self) -> bool:
        """Whether the column needs validation. Free text is always valid."""
        return self.limit is not None or not self.is_text


@dataclass(frozen=True)
class Attribute:
    """A column populated from a source column. Empty strings become null unless `keep_empty`."""

    name: str
    source: SourceColumn
    required: bool = False
    keep_empty: bool = False

    @property
    def type(self) -> DataType:
        return self.source.type


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from the attribute `of` in the same table."""

    name: str
    type: DataType
    of: str
    compute: Callable[[str], Column]
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column, named after its parent table's surrogate key."""

    parent: Table
    required: bool = False

    @property
    def name(self) -> str:
        return self.parent.id

    @property
    def type(self) -> DataType:
        return LongType()


@dataclass(frozen=True, eq=False)
class Table:
    """A dimension table with one row per natural `key`, or a fact table with no natural key.

    Key columns listed in `may_be_unknown` can be blank, and all blank values are treated as equal.
    """

    name: str
    id: str
    columns: tuple[Attribute | DerivedColumn | ForeignKey, ...]
    key: tuple[str, ...] = ()
    may_be_unknown: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.name

    @property
    def schema(self) -> StructType:
        fields = [StructField(column.name, column.type) for column in self.columns]
        return StructType([StructField(self.id, LongType()), *fields])

    @property
    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_columns(self) -> list[str]:
        return [self.id, *(column.name for column in self.columns if column.required)]

    @property
    def attributes(self) -> list[Attribute]:
        return [column for column in self.columns if isinstance(column, Attribute)]

    @property
    def details(self) -> list[Attribute]:
        """The attributes that are not part of the natural key."""
        return [
            attribute for attribute in self.attributes if attribute.name not in self.key
        ]

    @property
    def derived(self) -> list[DerivedColumn]:
        return [column for column in self.columns if isinstance(column, DerivedColumn)]

    @property
    def links(self) -> list[ForeignKey]:
        return [column for column in self.columns if isinstance(column, ForeignKey)]

    @property
    def key_columns(self) -> list[Attribute | ForeignKey]:
        return [column for column in self.columns if column.name in self.key]

    @property
    def key_sources(self) -> list[SourceColumn]:
        """The source columns that make up the natural key, resolved through foreign keys."""
        sources = []
        for column in self.key_columns:
            sources += (
                column.parent.key_sources
                if isinstance(column, ForeignKey)
                else [column.source]
            )
        return sources

    @property
    def naming_sources(self) -> list[SourceColumn]:
        """The source columns that must be populated to identify a row in this table."""
        sources = []
        for column in self.key_columns:
            if column.name not in self.may_be_unknown:
                sources += (
                    column.parent.naming_sources
                    if isinstance(column, ForeignKey)
                    else [column.source]
                )
        return sources

    @property
    def needed_sources(self) -> list[SourceColumn]:
        """The source columns that must be populated to insert a row into this table."""
        parent_sources = [
            source for fk in self.links for source in fk.parent.naming_sources
        ]
        return list(dict.fromkeys(self.naming_sources + parent_sources))

    @property
    def sources(self) -> list[SourceColumn]:
        """All source columns read when loading this table."""
        attribute_sources = [attribute.source for attribute in self.attributes]
        parent_sources = [
            source for fk in self.links for source in fk.parent.key_sources
        ]
        return list(dict.fromkeys(attribute_sources + parent_sources))

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((fk.parent.depth + 1 for fk in self.links), default=0)


def names(items: Iterable[SourceColumn | Attribute | ForeignKey | Table]) -> list[str]:
    return [item.name for item in items]


def with_ancestors(table: Table) -> list[Table]:
    """Return `table` and every table it references, directly or transitively."""
    ancestors = [
        ancestor for fk in table.links for ancestor in with_ancestors(fk.parent)
    ]
    return list(dict.fromkeys([*ancestors, table]))


def dependency_levels(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into dependency levels, parents first. Tables within a level are independent."""
    by_depth: dict[int, list[Table]] = {}
    for table in tables:
        by_depth.setdefault(table.depth, []).append(table)
    return [by_depth[depth] for depth in sorted(by_depth)]
