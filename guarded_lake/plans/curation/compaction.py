"""Compact the small files produced by backfills and highly parallel writes."""

from __future__ import annotations

from pyspark.sql.functions import avg, count

from guarded_lake.sources.tables import PartitionedTable

SMALL_FILE_BYTES = 16 << 20


def compact_table(
    table: PartitionedTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Compact multi-file partitions with a small average file size, and return the number of partitions rewritten.

    Values are copied without decryption, so no encryption key is needed. Output file size follows
    `spark.sql.adaptive.advisoryPartitionSizeInBytes`, and large partitions are split across tasks.
    """
    if not table.folder.exists():
        return 0
    table.finish_open_change()
    files = table.read().select(
        table.partition_values().alias("folder"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    is_fragmented = (count("*") > 1) & (avg("file_size") < small_file_bytes)
    partition_status = (
        files.distinct().groupBy("folder").agg(is_fragmented.alias("fragmented"))
    )
    partitions = [row.folder for row in partition_status.filter("fragmented").collect()]
    if partitions:
        table.replace(table.read(partitions).hint("rebalance", *table.partition_by))
    return len(partitions)
