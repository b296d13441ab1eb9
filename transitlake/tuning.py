"""Tuning limits that control how work is partitioned. None of them affects results.

Each can be set like any Spark setting, for example `--conf spark.transitlake.maxGroupRows=1000000`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of `df`, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Groups with more rows than this are treated as skewed and are never sorted in a single task.
MAX_GROUP_ROWS = Limit("spark.transitlake.maxGroupRows", 250_000)
# Non-skewed groups are partitioned so that a task sorts or merges at most about this many rows.
ROWS_PER_TASK = Limit("spark.transitlake.rowsPerTask", 500_000)
# A join key that is skewed on both sides is joined in tiles of this many rows per side.
TILE_ROWS = Limit("spark.transitlake.tileRows", 1000)
# Buckets with more texts than this on both sides are split again before comparison.
BUCKET_SKEW_THRESHOLD = Limit("spark.transitlake.crowdedBucket", 1000)
# Downloaded CSV files larger than this many bytes are read in chunks of about this size.
PIECE_BYTES = Limit("spark.transitlake.pieceBytes", 32 * 1024 * 1024)
# Number of file chunks a task checksums before passing the remainder to another task.
PIECES_PER_ROUND = Limit("spark.transitlake.piecesPerTurn", 8)
# Maximum file count for checking against a broadcast manifest, at eight bytes per file.
BROADCAST_FILES = Limit("spark.transitlake.broadcastFiles", 5_000_000)
# CSV files larger than this many bytes are split into blocks of RECORDS_PER_BLOCK records.
LARGE_FILE_BYTES = Limit("spark.transitlake.largeFileBytes", 512 * 1024)
RECORDS_PER_BLOCK = Limit("spark.transitlake.recordsPerBlock", 2000)
# Tiered compaction fan-in for append streams: the number of folders merged at once in each tier.
MERGE_FAN_IN = Limit("spark.transitlake.mergedAtOnce", 16)
# With this many files or splits per core, tasks are balanced and CSV blocks aren't shuffled.
REBALANCE_FILE_THRESHOLD = Limit("spark.transitlake.filesToEvenOut", 8)
