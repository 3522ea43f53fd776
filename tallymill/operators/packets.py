"""Extract valid TCP records from a packet or connection trace, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import TCP, host_by_last_dot
from tallymill.functions.clock import is_time_of_day, micros_since_midnight


def get_tcp_packets(trace: DataFrame) -> DataFrame:
    """Return TCP rows with both hosts, adding `src_ip`, `dst_ip` and `n_bytes` (0 if invalid)."""
    src = F.col("src")
    dst = F.col("dst")
    detail = F.col("detail")
    n_bytes = F.when(
        detail.rlike(r"\A[0-9]{1,9}\z"), detail.try_cast("bigint")
    ).otherwise(0)
    valid_packets = trace.filter(
        (F.col("protocol") == TCP) & src.contains(".") & dst.contains(".")
    )
    return valid_packets.withColumns(
        {
            "src_ip": host_by_last_dot(src),
            "dst_ip": host_by_last_dot(dst),
            "n_bytes": n_bytes,
        }
    )


def get_timed_tcp_packets(trace: DataFrame) -> DataFrame:
    """Return `get_tcp_packets` rows with a valid time, adding it as `time_us` since midnight."""
    time = F.col("time_text")
    return (
        get_tcp_packets(trace)
        .filter(is_time_of_day(time))
        .withColumn("time_us", micros_since_midnight(time))
    )
