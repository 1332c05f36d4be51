"""Generic loader for all dimension and fact tables in the model.

Dimensions load the first record of each new natural key. Fact tables load every record whose
foreign keys all resolve. New rows get surrogate ids in arrival order, higher than all earlier ids
but not contiguous. Each id is derived from the record's arrival number, so assigning ids needs no
sort, counter or second pass. Each row also keeps the `arrival_no` of its source record.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from martwright.functions.parsing import all_values_present, value, values
from martwright.model.spec import (
    ARRIVAL,
    Attribute,
    ForeignKey,
    SourceColumn,
    Table,
    dependency_levels,
    names,
)
from martwright.operators.frames import first_per_key, run_concurrently, union_all
from martwright.operators.lookup import (
    anti_join,
    hot_keys_of_each,
    lookup,
    prefilter_by_keys,
    bloom_filter_rows,
)
from martwright.operators.ordering import add_serial_numbers
from martwright.operators.sizing import is_broadcastable, materialize_for_stats
from martwright.plans.ledger import settle, filter_unsettled, with_digest
from martwright.quality.values import find_invalid_values
from martwright.sources.catalog import Tables
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction

logger = logging.getLogger(__name__)

VALUE_FAULTS = "value_faults"
SERIAL = "serial_no"

_LAST_IDS = "last_ids"
_IDS_ARE_RESERVED = "ids_are_reserved"
_KEYS_ARE_UNIQUE = "keys_are_unique"
# Foreign keys this high are sentinel values. Allocating above them would exhaust the id range.
_UNREACHABLE_ID = 2**62


@dataclass(frozen=True)
class Batch:
    """Staged rows with a `serial_no` from 1 to at most `span`, assigned in arrival order."""

    rows: DataFrame
    span: int

    @classmethod
    def of(cls, draft: Transaction, staged: DataFrame) -> Batch:
        first, last, count = staged.agg(
            F.min(ARRIVAL), F.max(ARRIVAL), F.count("*")
        ).first()
        max_reserved_id = max(draft.marks.get(_LAST_IDS, {}).values(), default=0)
        bounds = (first, last) if count else (1, 0)
        return cls(
            *add_serial_numbers(staged, {ARRIVAL: bounds}, SERIAL, max_reserved_id)
        )


def create_tables(draft: Transaction, tables: Sequence[Table]) -> None:
    """Create any missing tables as empty tables with their declared schemas."""
    for table in tables:
        draft.create(table, table.schema.add(ARRIVAL, LongType()))


def load_tables(draft: Transaction, batch: Batch, tables: Sequence[Table]) -> None:
    """Load the tables in dependency order, running independent loads concurrently.

    Invalid values never fail a load: unparseable ones become null, and overlong ones are kept
    without truncation.
    """
    create_tables(draft, tables)
    for level in dependency_levels(tables):
        loaders = {
            table: load_dimension if table.key else load_facts for table in level
        }
        run_concurrently(
            draft.spark, [partial(load, draft, batch, t) for t, load in loaders.items()]
        )


def load_and_report(draft: Transaction, batch: Batch, tables: Sequence[Table]) -> None:
    """Load the tables and record invalid values from their source columns in `value_faults`."""
    jobs = [partial(job, draft, batch, tables) for job in (load_tables, report_faults)]
    run_concurrently(draft.spark, jobs)


def report_faults(draft: Transaction, batch: Batch, tables: Sequence[Table]) -> None:
    """Record each unparseable or overlong value once as (arrival_no, column_name, fault, value)."""
    sources = dict.fromkeys(
        attr.source for table in tables for attr in table.attributes
    )
    if not (checked_sources := [source for source in sources if source.is_checked]):
        return
    faults = find_invalid_values(batch.rows, checked_sources, ARRIVAL)
    if draft.was_written(VALUE_FAULTS):
        faults = anti_join(
            faults, draft.read(VALUE_FAULTS), [ARRIVAL, "column_name", "value"]
        )
    if count := draft.append(VALUE_FAULTS, faults).count():
        logger.warning(
            "%d values do not fit their column; see table %s", count, VALUE_FAULTS
        )


def load_dimension(draft: Transaction, batch: Batch, table: Table) -> DataFrame:
    """Insert and return new dimension members. Parent tables must already be loaded.

    Records are deduplicated by key first, so fewer rows are cast and joined to parents. In large
    batches, first records are identified from the keys alone, so duplicates can be filtered out
    before full rows are sorted and shuffled.
    """
    key_cols = names(table.key_sources)
    non_key_sources = [
        source for source in table.sources if source.name not in key_cols
    ]
    valid_rows = batch.rows.filter(all_values_present(table.needed_sources))
    keyed = valid_rows.select(
        *values(table.key_sources), *names(non_key_sources), ARRIVAL, SERIAL
    )
    if non_key_sources:
        keyed = bloom_filter_rows(
            keyed,
            first_per_key(keyed.select(*key_cols, SERIAL), key_cols, SERIAL),
            SERIAL,
        )
    members = first_per_key(keyed, key_cols, SERIAL)
    if draft.was_written(table):
        members = anti_join(members, natural_keys(draft, table, members), key_cols)
    else:
        draft.notes(table)[_KEYS_ARE_UNIQUE] = True

    def to_target_column(attribute: Attribute) -> Column:
        skip_parsing = attribute.keep_empty or attribute.name in table.key
        column = col(attribute.source.name) if skip_parsing else value(attribute.source)
        return column.alias(attribute.name)

    typed = members.select(
        reserve_ids(draft, batch, table),
        *map(to_target_column, table.attributes),
        *values(_parent_sources(table)),
        ARRIVAL,
    )
    typed = typed.withColumns(
        {attr.name: attr.compute(attr.of) for attr in table.derived}
    )
    return draft.append(table, resolve_foreign_keys(draft, typed, table))


def load_facts(
    draft: Transaction, batch: Batch, table: Table, keep_keys: bool = False
) -> DataFrame:
    """Load the batch's new sales, record them in the ledger and return the inserted facts.

    Parent tables must already be loaded. With `keep_keys`, the result includes each parent's
    natural key as well as its id.
    """
    unsettled_batch = replace(
        batch, rows=filter_unsettled(draft, with_digest(batch.rows, table))
    )
    unfiltered_keys = batch.rows.select(*values(_parent_sources(table)))

    def append_facts() -> DataFrame:
        records = resolve_fact_records(draft, unsettled_batch, table)
        facts = resolve_foreign_keys(draft, records, table, unfiltered_keys, keep_keys)
        if not keep_keys:
            return draft.append(table, facts)
        facts = materialize(facts)
        draft.append(table, facts)
        return facts

    return run_concurrently(
        draft.spark, [append_facts, partial(settle, draft, unsettled_batch.rows)]
    )[0]


def resolve_fact_records(
    draft: Transaction, batch: Batch, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Return the records that have all required dimension keys, with typed values and new ids."""
    return batch.rows.filter(all_values_present(table.needed_sources)).select(
        reserve_ids(draft, batch, table),
        *(
            value(attribute.source).alias(attribute.name)
            for attribute in table.attributes
        ),
        *values(_parent_sources(table)),
        ARRIVAL,
        *passthrough_cols,
    )


def resolve_foreign_keys(
    draft: Transaction,
    rows: DataFrame,
    table: Table,
    keys_like: DataFrame | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Replace parent natural keys with surrogate ids, dropping rows with no matching parent.

    Small parents are joined first: they need no shuffle, and narrow the rows for the joins that do.
    Hot keys for all remaining parents are detected in a single pass.
    """
    id_lookups = {
        fk.parent: surrogate_key_lookup(draft, fk.parent, rows) for fk in table.links
    }
    join_keys = {parent: names(parent.key_sources) for parent in id_lookups}
    keys_like = rows if keys_like is None else keys_like
    large_parents = [
        parent
        for parent in id_lookups
        if not (is_broadcastable(id_lookups[parent]) or is_broadcastable(keys_like))
    ]
    hot_keys = dict(
        zip(
            large_parents,
            hot_keys_of_each(
                keys_like, [join_keys[parent] for parent in large_parents]
            ),
        )
    )
    for parent in sorted(id_lookups, key=lambda parent: parent in large_parents):
        options = {
            "null_safe": True,
            "spread_by": ARRIVAL,
            "hot": hot_keys.get(parent, {}),
        }
        rows = lookup(rows, id_lookups[parent], join_keys[parent], **options)
        rows = rows if keep_keys else rows.drop(*join_keys[parent])
    return rows


def natural_keys(tables: Tables, table: Table, required_keys: DataFrame) -> DataFrame:
    """Return the ids and natural keys of stored rows, using staging column names for the keys.

    `required_keys` must have the same key columns. Rows whose key is not in it may be omitted.
    """
    rows = tables.read(table, table.id, *table.key)
    for key_col in table.key_columns:
        if isinstance(key_col, ForeignKey):
            parent_keys = natural_keys(tables, key_col.parent, required_keys)
            rows = lookup(rows, parent_keys, key_col.name).drop(key_col.name)
        else:
            rows = rows.withColumnRenamed(key_col.name, key_col.source.name)
    if any(isinstance(key_col, ForeignKey) for key_col in table.key_columns):
        return rows
    return prefilter_by_keys(rows, required_keys.select(*names(table.key_sources)))


def surrogate_key_lookup(
    draft: Transaction, table: Table, required_keys: DataFrame
) -> DataFrame:
    """Return one id per stored natural key, covering at least those in `required_keys`.

    An externally loaded dimension may contain duplicate keys, which would duplicate sales in the
    join. In that case the lowest id is used.
    """
    keys = natural_keys(draft, table, required_keys)
    if draft.notes(table).get(_KEYS_ARE_UNIQUE):
        return keys
    return keys.groupBy(*names(table.key_sources)).agg(F.min(table.id).alias(table.id))


def reserve_ids(draft: Transaction, batch: Batch, table: Table) -> Column:
    """Reserve a range of the table's ids for the batch and return the id column expression."""
    last_ids = draft.marks.setdefault(_LAST_IDS, {})
    last_id = last_ids.get(table.name, 0)
    if draft.was_written(table) and not draft.notes(table).get(_IDS_ARE_RESERVED):
        last_id = max(last_id, _highest_id_in_use(draft, table))
    draft.notes(table)[_IDS_ARE_RESERVED] = True
    last_ids[table.name] = last_id + batch.span
    return (col(SERIAL) + last_id).alias(table.id)


def claim_new_files(draft: Transaction, staged: DataFrame, ledger: str) -> DataFrame:
    """Return the rows from files not yet in the ledger, and record those files in it.

    Identical rows can be distinct sales, so reruns are deduplicated by file rather than by row.
    """
    files = staged.select("file_no").distinct()
    if draft.was_written(ledger):
        processed_files = materialize_for_stats(
            files.join(draft.read(ledger), "file_no", "semi")
        )
        staged = lookup(staged, processed_files, "file_no", "anti", spread_by=ARRIVAL)
        files = files.join(processed_files, "file_no", "anti")
    draft.append(ledger, files)
    return staged


def _highest_id_in_use(draft: Transaction, table: Table) -> int:
    """Return the highest id in the table or in any foreign key that references it.

    Dangling foreign keys are included so that a new member is never linked to unrelated sales.
    """
    children = [t for t in draft.stored_tables if table.id in names(t.links)]
    referenced_ids = [
        draft.read(t, table.id).filter(col(table.id) < _UNREACHABLE_ID)
        for t in children
    ]
    return (
        union_all([draft.read(table, table.id), *referenced_ids])
        .agg(F.max(table.id))
        .first()[0]
        or 0
    )


def _parent_sources(table: Table) -> list[SourceColumn]:
    return [source for fk in table.links for source in fk.parent.key_sources]
