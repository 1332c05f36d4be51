"""Helpers for measuring shuffle write volume."""


def measure_shuffle_bytes(spark, action):
    """Run `action` and return (shuffle bytes written, its result)."""

    def get_total_shuffle_bytes():
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    result = action()
    return get_total_shuffle_bytes() - bytes_before, result
