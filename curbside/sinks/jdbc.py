"""Export to an external relational database over JDBC, in insert batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Insert batch sizes used for the two tables.
TICKET_BATCH_ROWS = 500
WEATHER_BATCH_ROWS = 300


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int,
    properties: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Append `df` to `table` at `url`, sending rows in batches of `batch_rows`.

    Each Spark partition opens one connection and commits its own inserts, so `partitions` caps
    the number of concurrent connections the database sees. The JDBC driver named in
    `properties["driver"]` must be on the executors' class path.
    """
    out = df.coalesce(partitions) if partitions else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .options(**dict(properties or {}))
        .mode("append")
        .save()
    )
