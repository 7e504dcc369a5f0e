"""Writers: full refreshes that keep the old table until the new one is ready."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hrstar.session import hadoop_path, scratch_dir


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never an input or a target)."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage(df: DataFrame, spark: SparkSession, label: str) -> tuple[DataFrame, str]:
    """Materialise ``df`` once into a fresh scratch folder and read it back.

    The staged copy fixes the rows (so several writes and counts agree), cuts
    the lineage, and lets a job finish all its work before it replaces a table.
    """
    path = scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def new_version(target: str) -> str:
    """The folder of the next version of the table at ``target``."""
    return f"{target}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def full_refresh(df: DataFrame, target: str, spark: SparkSession) -> DataFrame:
    """Make the rows of ``df`` the newest version of the table at ``target``.

    Each refresh writes a version folder of its own, once, so the version
    before stays readable while and after the new one is written, and a
    failed run changes nothing.  A rerun gives the same rows.  Old versions
    are left for the table's owner to clear.  Returns the new version.
    """
    path = new_version(target)
    df.write.parquet(path)
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version of the table at ``target``, if there is one."""
    folder, fs = hadoop_path(spark, target)
    if not fs.exists(folder):
        return None
    done = [str(s.getPath()) for s in fs.listStatus(folder) if fs.exists(hadoop_path(spark, f"{s.getPath()}/_SUCCESS")[0])]
    return spark.read.parquet(max(done)) if done else None


def run_together(jobs: dict[str, Callable[[], object]], max_parallel: int = 4) -> dict[str, object]:
    """Run independent writes as concurrent Spark jobs and return their results by name.

    Each job is submitted from its own driver thread, so the scheduler can
    fill the cluster with the tasks of several small writes at once instead
    of running them one after another.  The first failure is raised.
    """
    if len(jobs) <= 1 or max_parallel <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
