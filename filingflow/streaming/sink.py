"""Small streaming building blocks: appending a stream to a table, distinct files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pipeline import finish, start
from .store import Store


def append_to_table(stream: DataFrame, store: Store, name: str) -> None:
    """Append what ``stream`` has not yet delivered to table ``name`` (one triggered run).

    The table's checkpoint records what was taken, so running again after a
    stop appends only rows that arrived since.
    """
    finish(start(stream, store, name))


def distinct_files(raw: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Each ``file_path`` once across all micro-batches of a raw stream.

    Two stateful de-duplications: first on (file, salt), with the salt taken
    from the row's position, so the rows of one very large file are spread
    over ``salt_buckets`` tasks instead of one; then on the file alone, over
    at most ``salt_buckets`` rows per file.  State holds keys per file (not
    per row), so it grows with the number of files received.
    """
    salted = raw.select("file_path", F.pmod(F.xxhash64("row_no"), F.lit(salt_buckets)).alias("_salt"))
    return salted.dropDuplicates(["file_path", "_salt"]).select("file_path").dropDuplicates(["file_path"])
