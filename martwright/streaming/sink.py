"""A `foreachBatch` sink that commits each micro-batch to a warehouse exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.scratch import short_lived_scratch
from martwright.sources.warehouse import STREAMS_FOLDER, Transaction, Warehouse

_STREAMS = "streams"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream registered in the warehouse as `name`.

    The stream runs every `trigger_interval`, such as "1 minute". Without an interval, it processes
    all available data and stops.

    Spark replays a batch if it fails before checkpointing it as complete. The batch ID is committed
    in the same transaction as its rows, so a replayed batch is detected and skipped.
    """
    with warehouse.change() as txn:
        initial = {
            "checkpoint": f"{STREAMS_FOLDER}/{name}-{uuid.uuid4().hex}",
            "last_batch": -1,
        }
        checkpoint = txn.marks.setdefault(_STREAMS, {}).setdefault(name, initial)[
            "checkpoint"
        ]

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), warehouse.change() as txn:
            progress = txn.marks[_STREAMS][name]
            if batch_id > progress["last_batch"]:
                process_batch(txn, batch_df)
                progress["last_batch"] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/{checkpoint}")
        .trigger(**trigger)
        .start()
    )
