"""Spark session and shared-storage helpers.

Jobs in this library never pick a machine-local scratch folder. Anything they
write for lineage cutting or hand-off goes under the shared folder the cluster
names as its checkpoint directory (``spark.checkpoint.dir``), read from the
running session, or else under the cluster's table warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the library's jobs: adaptive execution to coalesce small
# shuffles and split skewed join partitions, UTC so that naive timestamps and
# date buckets never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tallykit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return directory.rstrip("/") if directory else None


def output_root(spark: SparkSession) -> str:
    """Where jobs write what they produce when the caller names no folder.

    The session's shared checkpoint folder, else the cluster's table
    warehouse; both are locations the cluster configures for all executors.
    """
    return checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job."""
    return f"{output_root(spark)}/tallykit/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut the lineage of ``df`` by writing it once as Parquet and reading it back.

    The table goes to a fresh folder under the session's shared checkpoint
    folder (or the warehouse), so it survives the loss of any executor, and
    unlike ``DataFrame.checkpoint`` the rows are computed only once.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_all(writes: list) -> None:
    """Run independent write actions as concurrent Spark jobs (one thread each).

    Spark schedules jobs submitted from separate threads side by side, so
    several small outputs take about as long as the largest one.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(8, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Zips the installed package once per application and hands it to
    ``SparkContext.addPyFile``, which distributes it with the job. Needed by
    the jobs that run Python on executors (CSV files, workbooks, forecasts)
    when the cluster's Python does not already have the package installed.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="tallykit-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
