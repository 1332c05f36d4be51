"""Size estimates used to choose between query plans for small and large inputs."""

from pyspark.sql import DataFrame

from martwright.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in `explain("cost")`, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of `df`."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(df: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`; 0 if broadcasts are off."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return max(conf.autoBroadcastJoinThreshold(), 0)


def is_broadcastable(df: DataFrame) -> bool:
    """True if `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= broadcast_threshold(df)


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` to get accurate size statistics, unless it is already broadcastable.

    Use this when `df` is likely much smaller than estimated: estimates ignore filters and multiply
    across joins. Writing a small result is cheap and can avoid shuffling the large side of a join.
    """
    return df if is_broadcastable(df) else materialize(df)


def repartition_to_cores(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    Intended for work whose per-row cost far exceeds that of a shuffle. A large scan already has
    enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, partition_col)
        if df.rdd.getNumPartitions() * 2 <= cores
        else df
    )
