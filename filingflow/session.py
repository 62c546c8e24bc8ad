"""Session-level helpers: the shared working folder and size-checked joins."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_STAGED: dict[tuple[str, str], str] = {}

# Largest lookup side that is broadcast, measured before the join: rows, and
# bytes of the side's rows written as JSON text (an upper bound of the
# compact in-memory form).  Beyond either bound the join shuffles on
# (key, salt), so a hot key of the big side is split over several tasks.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Buckets a hot key of the big side is split into when the lookup is joined by
# shuffle; the lookup side is copied once per bucket.
SALT_BUCKETS = 32


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read it, so generated artefacts, checkpointed
    intermediate results and streaming progress live there.  Only a local
    session (``local[...]`` master) without the setting gets a fresh local
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    with _LOCK:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            local = tempfile.mkdtemp(prefix="filingflow-")
            spark.sparkContext.setCheckpointDir(local)
            current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Python UDFs refer to the package's functions by module, so the workers must
    be able to import it.  The package is zipped once per application and added
    with ``addPyFile``, which copies it to every executor, including executors
    that join later.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="filingflow-lib-"), "filingflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the saved result.

    Used right after the XML parse: later filters and projections then read the
    parsed rows instead of re-running the parser, which the optimizer would
    otherwise repeat for every filter it pushes below the parse.  The result is
    a reliable checkpoint in the shared folder, so a lost executor does not
    force a re-parse.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_text(spark: SparkSession, name: str, text: str) -> str:
    """Write ``text`` once under the shared folder and return the file's path.

    The folder is named by ``name`` (content addressed by the caller), so a
    second call reuses the file written by the first.
    """
    base = shared_dir(spark)
    key = (base, name)
    with _LOCK:
        if key in _STAGED:
            return _STAGED[key]
    folder = f"{base}/filingflow_staged/{name}"
    try:
        files = spark.read.text(folder).inputFiles()
    except Exception:
        files = []
    if not files:
        (
            spark.createDataFrame([(text,)], "value string")
            .coalesce(1)
            .write.mode("ignore")
            .text(folder)
        )
        files = spark.read.text(folder).inputFiles()
    path = files[0]
    with _LOCK:
        _STAGED[key] = path
    return path


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join a per-key lookup table (at most one row per key) onto a large table.

    The lookup side is measured first (row count and serialized size, in one
    pass); it is broadcast only within both bounds.  A larger lookup is joined
    by shuffle on (key, salt): each big row gets a salt from a hash of its own
    columns, and the lookup is copied once per salt value, so a key holding a
    large share of the big side is spread over ``salt_buckets`` tasks.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in small.columns])))
    measured = small.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()
    if measured["n"] <= max_broadcast_rows and measured["b"] <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    salt = "_lookup_salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    copies = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_big.join(copies, keys + [salt], how).drop(salt)
