"""Ledger of processed staged sales, maintained by every type of load for idempotency.

A sale is *settled* once it has been loaded as a fact, quarantined or dropped. The ledger is
committed atomically with those outcomes, so batch, streaming and file loads can run in any order,
and replay the same rows, without losing or duplicating a sale.

Identical records can be distinct sales, and two producers can use the same arrival numbers. A sale
is therefore identified by its arrival number plus a digest of its file metadata and contents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from martwright.model.retail import SALES
from martwright.model.spec import ARRIVAL, Table, names
from martwright.operators.frames import union_all
from martwright.operators.sizing import is_broadcastable, materialize_for_stats
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Snapshot

SETTLED_SALES = "settled_sales"
DIGEST = "sale_digest"

_LEDGER_COLUMNS = [ARRIVAL, DIGEST]


def with_digest(staged: DataFrame, fact_table: Table = SALES) -> DataFrame:
    """Add a hash of each row's file metadata and the source columns of `fact_table`."""
    if DIGEST in staged.columns:
        return staged
    metadata_cols = [
        name for name in ("file_no", "landed_at") if name in staged.columns
    ]
    return staged.withColumn(
        DIGEST, xxhash64(*metadata_cols, *names(fact_table.sources))
    )


def filter_unsettled(
    snapshot: Snapshot, sales: DataFrame, *extra_ledgers: str
) -> DataFrame:
    """Return the sales that are not in the ledger or in any of the `extra_ledgers` tables.

    Only entries within the arrival number range of `sales` are read. New sales usually have none,
    in which case the input DataFrame itself is returned.
    """
    ledgers = list(filter(snapshot.was_written, [SETTLED_SALES, *extra_ledgers]))
    if not ledgers:
        return sales
    entries = union_all(snapshot.read(name, *_LEDGER_COLUMNS) for name in ledgers)
    entries_in_range = materialize_for_stats(
        entries.filter(col(ARRIVAL).between(*_arrival_range(sales)))
    )
    if entries_in_range.isEmpty():
        return sales
    unsettled = _exclude_listed(with_digest(sales), entries_in_range)
    return unsettled.selectExpr(*(f"`{name}`" for name in sales.columns))


def settle(draft: Transaction, sales: DataFrame) -> None:
    draft.append(SETTLED_SALES, with_digest(sales).select(ARRIVAL, DIGEST))


def _exclude_listed(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Anti-join `sales` against ledger `entries`.

    If `entries` is too large to broadcast, only keys are compared, to avoid shuffling full records.
    Sales outside its arrival range bypass the join. Unmatched sales within the range, usually few
    or none, are then retrieved with a semi join.
    """
    if is_broadcastable(entries):
        return sales.join(entries, _LEDGER_COLUMNS, "anti")
    is_in_range = col(ARRIVAL).between(*_arrival_range(entries))
    in_range = sales.filter(is_in_range)
    out_of_range = sales.filter(~is_in_range | isnull(ARRIVAL))
    new_keys = materialize(
        in_range.select(*_LEDGER_COLUMNS).join(entries, _LEDGER_COLUMNS, "anti")
    )
    return (
        out_of_range
        if new_keys.isEmpty()
        else out_of_range.unionByName(in_range.join(new_keys, _LEDGER_COLUMNS, "semi"))
    )


def _arrival_range(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min(ARRIVAL), F.max(ARRIVAL)).first())
