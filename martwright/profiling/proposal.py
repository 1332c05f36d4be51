"""Infer a dimensional model from flat records alone.

The declared model is never used. Spark scans every record, and the model is derived from the few
thousand resulting statistics. Column names only serve to name tables and break ties between keys.

1. Profile each column and infer the type that nearly all of its values parse as.
2. Measure the dependency between every pair of text columns. Columns that determine each other
   and at least one further column identify an entity. Together with their dependents, they form
   its column group (`family`). A cheap pass over all records first computes an upper bound on
   each pair's agreement. Exact counts follow only where that bound is inconclusive.
3. Choose each group's natural key by minimizing storage cost: one row per key, plus the
   exceptions. Each column is tried alone, then the best is paired with each of the others.
4. Measure the chosen keys against all columns. Assign each column to the dimension whose key best
   determines it. A dimension whose key is determined by another's becomes its sub-dimension.
5. Columns that depend only weakly on a key may describe a one-to-many child entity, such as pets.
   If the key plus one of those columns determines the others, they form a sub-dimension. So does
   each low-cardinality code list.
6. Columns that no key determines stay with the facts, as a measure, a date or a plain attribute.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DateType, DecimalType, IntegerType

from martwright.functions.parsing import value_sql
from martwright.model.retail import TEXT_COLUMNS
from martwright.model.spec import ARRIVAL, SourceColumn
from martwright.operators.agreement import majority_agreement
from martwright.operators.codes import ColumnEncoding, codings_of
from martwright.operators.frames import cells, run_concurrently, with_column_names
from martwright.sources.catalog import read_staging

Key = tuple[str, ...]
Measure = Callable[..., list["_Evidence"]]

_TYPES = {"date": DateType(), "int": IntegerType(), "decimal": DecimalType(18, 4)}
_TYPE_INFERENCE_THRESHOLD = 0.95
# Dependency strength needed for a column to belong to a dimension, and to count as stable there.
_MIN_MEMBERSHIP_STRENGTH = 0.5
_MIN_STABLE_STRENGTH = 0.9
# How strongly a key must determine another dimension's key to be that dimension's parent.
_MIN_PARENT_STRENGTH = 0.75
# Names are more stable than e.g. phone numbers, so a key without the name must be clearly better.
_NAME_ADVANTAGE = 2
# A second key column trivially determines itself, so it must reduce the cost by more than that.
_QUALIFIER_PENALTY = 1.2
# Minimum average number of members per value for a text attribute to get its own lookup table.
_CODE_LIST_MIN_REPEATS = 20

_RESULT_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "data_type": pa.string(),
        "table_name": pa.string(),
        "table_kind": pa.string(),
        "parent_table": pa.string(),
        "natural_key": pa.string(),
        "role": pa.string(),
        "strength": pa.float64(),
    }
)


@dataclass(frozen=True)
class _ColumnProfile:
    filled: int
    distinct: int
    commonest: int
    type: str

    @property
    def is_text(self) -> bool:
        return self.type == "text"


@dataclass(frozen=True)
class _Evidence:
    """A candidate key and its `majority_agreement` row for each column measured against it.

    `owner` is the parent dimension whose key this one extends, if any. For columns in `rough`,
    the agreement is only an upper bound.
    """

    key: Key
    agreement: dict[str, Row]
    owner: str | None = None
    rough: frozenset[str] = frozenset()

    @property
    def members(self) -> int:
        return max(
            (stats.keys_compared for stats in self.agreement.values()), default=0
        )

    def explains(self, column: str, profile: _ColumnProfile) -> float:
        """Return how much better the key predicts a column than its mode does, from 0 to 1.

        Each member's first row trivially agrees with itself, so it is excluded.
        """
        stats = self.agreement.get(column)
        repeat_rows = stats.rows_compared - stats.keys_compared if stats else 0
        if not repeat_rows or profile.commonest == profile.filled:
            return 0.0
        accuracy = (stats.rows_agreeing - stats.keys_compared) / repeat_rows
        baseline = profile.commonest / profile.filled
        return max(0.0, (accuracy - baseline) / (1 - baseline))

    def stored_cells(self, profiles: dict[str, _ColumnProfile]) -> int:
        """Count the values needed to store these columns: one per member, plus the exceptions."""
        column_stats = [
            stats for column, stats in self.agreement.items() if column in profiles
        ]
        saved_cells = sum(
            stats.rows_agreeing - stats.keys_compared for stats in column_stats
        )
        return sum(profile.filled for profile in profiles.values()) - saved_cells


def propose_dimensional_model(spark: SparkSession, folder: str) -> DataFrame:
    """Propose the facts, dimensions, sub-dimensions and natural keys of the staged sales."""
    return propose_model(read_staging(spark, folder), TEXT_COLUMNS)


def propose_model(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each of the text `columns` to a table. `records` must have a unique `arrival_no`.

    Returns one row per column, with its `data_type`, its `table_name`, that table's `table_kind`,
    `parent_table` and `natural_key`, and the column's `role` there. `strength` is how strongly the
    dimension's key determines the column; it is null for columns that stay with the facts.
    """
    spark = records.sparkSession
    profiling_jobs = [
        partial(job, records, columns) for job in (_profile_columns, codings_of)
    ]
    profiles, codings = run_concurrently(spark, profiling_jobs)
    measure = partial(_measure_dependencies, records, codings)
    text_profiles = {
        column: p for column, p in profiles.items() if p.is_text and p.distinct > 1
    }
    single_column_keys = _measure_single_column_keys(measure, text_profiles)

    column_groups = _find_column_groups(single_column_keys, text_profiles)
    search_jobs = [
        partial(_find_natural_key, measure, group, single_column_keys)
        for group in column_groups
    ]
    keys: dict[str, Key] = {}
    for group, key in zip(column_groups, run_concurrently(spark, search_jobs)):
        # Skip overlapping keys: a city that is part of the store key is not a separate dimension.
        if not any(set(key) & set(existing_key) for existing_key in keys.values()):
            keys[_derive_table_name(group, key[0], taken=keys)] = key
    dimensions = dict(zip(keys, measure(list(keys.values()), columns)))

    search_jobs = [
        partial(_find_child_entity, measure, owner, text_profiles, dimensions)
        for owner in dimensions
    ]
    for child in filter(None, run_concurrently(spark, search_jobs)):
        dimensions[
            _derive_table_name(child.agreement, child.key[-1], taken=dimensions)
        ] = child

    rows = [_assign_column(column, profiles, dimensions) for column in columns]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RESULT_SCHEMA))


def _profile_columns(
    records: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnProfile]:
    """Profile columns and infer their types. Zero-padded numbers, like postal codes, are text."""
    parseable_counts = [
        expr(
            f"sum(if({value_sql(SourceColumn('value', data_type))} IS NULL, 0, count))"
        ).alias(name)
        for name, data_type in _TYPES.items()
    ]
    column_stats = (
        cells(records, columns)
        .filter("value <> ''")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("filled"),
            count("*").alias("distinct"),
            F.max("count").alias("commonest"),
            expr("sum(if(value RLIKE '^0[0-9]+$', count, 0))").alias("codes"),
            *parseable_counts,
        )
    )
    profiles = {}
    for row in with_column_names(column_stats, columns, "left").fillna(0).collect():
        matching_types = (
            name
            for name in _TYPES
            if row[name] - row.codes > _TYPE_INFERENCE_THRESHOLD * row.filled
        )
        inferred_type = next(matching_types, "text")
        profiles[row.column_name] = _ColumnProfile(
            row.filled, row.distinct, row.commonest, inferred_type
        )
    return {column: profiles[column] for column in columns}


def _measure_single_column_keys(
    measure: Measure, texts: dict[str, _ColumnProfile]
) -> dict[str, _Evidence]:
    """Measure each column as a key, using exact counts only where the upper bound is high enough."""
    upper_bounds = measure([(column,) for column in texts], list(texts), rough=True)
    columns_to_refine = [
        [
            name
            for name in texts
            if name in bound.rough
            and bound.explains(name, texts[name]) >= _MIN_PARENT_STRENGTH
        ]
        for bound in upper_bounds
    ]
    return dict(
        zip(
            texts,
            _refine_with_exact_counts(
                measure, upper_bounds, list(texts), columns_to_refine
            ),
        )
    )


def _refine_with_exact_counts(
    measure: Measure,
    candidates: list[_Evidence],
    columns: list[str],
    only: list[list[str]],
) -> list[_Evidence]:
    """Replace upper bounds with exact counts for each candidate key's columns in `only`."""
    columns_by_key = {
        candidate.key: dependents
        for candidate, dependents in zip(candidates, only)
        if dependents
    }
    evidence = {candidate.key: candidate for candidate in candidates}
    for exact in measure(
        list(columns_by_key), columns, only=list(columns_by_key.values())
    ):
        previous = evidence[exact.key]
        approx_columns = previous.rough.difference(columns_by_key[exact.key])
        evidence[exact.key] = _Evidence(
            exact.key, previous.agreement | exact.agreement, rough=approx_columns
        )
    return list(evidence.values())


def _find_column_groups(
    alone: dict[str, _Evidence], texts: dict[str, _ColumnProfile]
) -> list[dict[str, _ColumnProfile]]:
    """Group text columns by the entity they describe, largest group first. Groups may overlap."""

    def determines(key: str, column: str, min_strength: float) -> bool:
        return alone[key].explains(column, texts[column]) >= min_strength

    key_groups: list[set[str]] = []
    for key in texts:
        if any(
            determines(key, column, _MIN_STABLE_STRENGTH)
            for column in texts
            if column != key
        ):
            dependents = (
                column
                for column in texts
                if determines(key, column, _MIN_PARENT_STRENGTH)
            )
            equivalent_keys = {
                column
                for column in dependents
                if determines(column, key, _MIN_PARENT_STRENGTH)
            }
            merged_group = {key}.union(
                *(group for group in key_groups if group & equivalent_keys)
            )
            key_groups = [
                *(group for group in key_groups if not group & equivalent_keys),
                merged_group,
            ]
    column_groups = [
        {
            name: p
            for name, p in texts.items()
            if any(determines(k, name, _MIN_STABLE_STRENGTH) for k in group)
        }
        for group in key_groups
    ]
    return sorted(column_groups, key=len, reverse=True)


def _find_natural_key(
    measure: Measure, family: dict[str, _ColumnProfile], alone: dict[str, _Evidence]
) -> Key:
    """Return the lowest-cost one- or two-column natural key for a column group.

    Composite keys lead with the group's name column, or the best single column if it has none.
    A column that determines the leading column is an alternate key, so it is not paired with it.
    """
    name_column = next(
        (column for column in family if _split_column_name(column)[1:] == ["name"]),
        None,
    )

    def cost(evidence: _Evidence) -> float:
        storage_cost = evidence.stored_cells(family) * _QUALIFIER_PENALTY ** (
            len(evidence.key) - 1
        )
        return storage_cost / (_NAME_ADVANTAGE if name_column in evidence.key else 1)

    # Upper bounds understate cost, so the cheapest column is final once its own counts are exact.
    candidates = {column: alone[column] for column in family}
    while approx_columns := (
        best := min(candidates.values(), key=cost)
    ).rough.intersection(family):
        (candidates[best.key[0]],) = _refine_with_exact_counts(
            measure, [best], list(family), [sorted(approx_columns)]
        )
    leading = name_column or best.key[0]
    pairs = [
        (leading, col)
        for col in family
        if alone[col].explains(leading, family[leading]) < _MIN_PARENT_STRENGTH
    ]
    return min([best, *measure(pairs, list(family))], key=cost).key


def _find_child_entity(
    measure: Measure,
    owner: str,
    texts: dict[str, _ColumnProfile],
    dimensions: dict[str, _Evidence],
) -> _Evidence | None:
    """Find a child entity keyed by the owner's key plus one weakly dependent column, if any.

    Picks the highest-cardinality column that removes most of the prediction error for others.
    """
    assignments = {
        column: _find_best_dimension(column, profile, dimensions)
        for column, profile in texts.items()
    }
    weak_dependents = {
        col: strength
        for col, (dim, strength) in assignments.items()
        if dim == owner and strength < _MIN_STABLE_STRENGTH
    }
    if len(weak_dependents) < 2:
        return None

    def keep_determined_columns(evidence: _Evidence) -> _Evidence:
        determined = [
            col
            for col in weak_dependents
            if 3 * (1 - evidence.explains(col, texts[col])) < 1 - weak_dependents[col]
        ]
        return replace(
            evidence,
            agreement={col: evidence.agreement[col] for col in determined},
            owner=owner,
        )

    keys = [(*dimensions[owner].key, column) for column in weak_dependents]
    candidates = map(keep_determined_columns, measure(keys, list(weak_dependents)))
    valid_candidates = [
        evidence for evidence in candidates if len(evidence.agreement) > 1
    ]
    return max(
        valid_candidates,
        key=lambda evidence: texts[evidence.key[-1]].distinct,
        default=None,
    )


def _derive_table_name(
    columns: Iterable[str], key_column: str, taken: Iterable[str]
) -> str:
    """Return the shortest unused prefix `key_column` shares with another column, else its name."""
    key_words = _split_column_name(key_column)
    other_words = [_split_column_name(col) for col in columns if col != key_column]
    prefix_lengths = [
        n
        for n in range(1, len(key_words))
        if any(words[:n] == key_words[:n] for words in other_words)
    ]
    prefixes = ("_".join(key_words[:length]) for length in prefix_lengths)
    return next((prefix for prefix in prefixes if prefix not in taken), key_column)


def _split_column_name(column: str) -> list[str]:
    return [
        word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[^\W_A-Z]+", column)
    ]


def _measure_dependencies(
    records: DataFrame,
    codings: Mapping[str, ColumnEncoding],
    keys: Sequence[Key],
    columns: Sequence[str],
    only: Sequence[Sequence[str]] | None = None,
    rough: bool = False,
) -> list[_Evidence]:
    """Collect agreement statistics for each candidate key against `columns`.

    A key's own columns agree in every row, so their counts are exact even when `rough` is set.
    """
    if not keys:
        return []
    options = {"only": only, "rough": rough, "codings": codings}
    agreement_df = majority_agreement(records, ARRIVAL, keys, columns, **options)
    approx_columns = frozenset(columns if rough else ())
    evidence = [
        _Evidence(key, {}, rough=approx_columns.difference(key)) for key in keys
    ]
    for row in agreement_df.collect():
        evidence[row.key_no].agreement[columns[row.column_no]] = row
    return evidence


def _assign_column(
    column: str, profiles: dict[str, _ColumnProfile], dimensions: dict[str, _Evidence]
) -> dict:
    profile = profiles[column]
    dim_name, strength = _find_best_dimension(column, profile, dimensions)
    if dim_name:
        parent = _find_parent_dimension(dim_name, profiles, dimensions)
        table_kind, parent_table = (
            ("sub-dimension", f"dim_{parent}") if parent else ("dimension", "fact")
        )
        table = (
            f"dim_{dim_name}",
            table_kind,
            parent_table,
            ", ".join(dimensions[dim_name].key),
        )
        role = _infer_dimension_role(column, profile, dimensions[dim_name], strength)
        if role == "code list":
            table = (f"dim_{column}", "sub-dimension", f"dim_{dim_name}", column)
    elif profile.type == "date":
        table = (f"dim_{column}", "dimension", "fact", column)
        role = "natural key"
    else:
        table = ("fact", "fact", None, None)
        role = _infer_fact_role(column, profile)
    return dict(
        zip(_RESULT_SCHEMA.names, (column, profile.type, *table, role, strength))
    )


def _find_best_dimension(
    column: str, profile: _ColumnProfile, dimensions: dict[str, _Evidence]
) -> tuple[str, float] | tuple[None, None]:
    """Find the dimension whose key best determines a column, breaking ties by fewest members."""
    for name, evidence in dimensions.items():
        if column in evidence.key:
            return name, 1.0
    strengths = {
        name: evidence.explains(column, profile)
        for name, evidence in dimensions.items()
    }
    best = max(
        strengths,
        key=lambda name: (strengths[name], -dimensions[name].members),
        default=None,
    )
    return (
        (best, strengths[best])
        if best and strengths[best] >= _MIN_MEMBERSHIP_STRENGTH
        else (None, None)
    )


def _find_parent_dimension(
    family: str, profiles: dict[str, _ColumnProfile], dimensions: dict[str, _Evidence]
) -> str | None:
    """Return the dimension's owner, else the smallest larger dimension that determines its key."""
    dimension = dimensions[family]
    if dimension.owner:
        return dimension.owner
    candidate_parents = [
        name
        for name, other in dimensions.items()
        if not other.owner
        and other.members > dimension.members
        and all(
            other.explains(column, profiles[column]) >= _MIN_PARENT_STRENGTH
            for column in dimension.key
        )
    ]
    return min(
        candidate_parents, key=lambda name: dimensions[name].members, default=None
    )


def _infer_dimension_role(
    column: str, profile: _ColumnProfile, dimension: _Evidence, strength: float
) -> str:
    if column in dimension.key:
        return "natural key"
    if _is_id(column):
        return "source id"
    if strength < _MIN_STABLE_STRENGTH:
        return "changing attribute"
    is_code = (
        profile.is_text
        and profile.distinct * _CODE_LIST_MIN_REPEATS <= dimension.members
    )
    return "code list" if is_code else "attribute"


def _infer_fact_role(column: str, profile: _ColumnProfile) -> str:
    if _is_id(column):
        return "source id"
    return "attribute" if profile.is_text else "measure"


def _is_id(column: str) -> bool:
    return "id" in _split_column_name(column)
