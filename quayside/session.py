"""Where jobs keep the tables they write.

Tables and cut lineage live in the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a private scratch folder, as tests do; a cluster session without it is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="quayside-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[key].rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def unique_name(prefix: str) -> str:
    clean = re.sub(r"[^a-z0-9_]", "_", prefix.lower())
    return f"{clean}_{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/quayside/{unique_name(purpose)}"


def work_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database whose tables live under the shared folder."""
    name = unique_name(purpose)
    location = f"{shared_dir(spark)}/quayside/db/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
