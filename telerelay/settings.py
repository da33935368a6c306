"""Session settings and shared names of the relay.

The relay parses bodies with Spark's variant type; JSON objects that repeat a
member name must parse with the last value winning, which Spark only allows
with ``spark.sql.variant.allowDuplicateKeys``.  :func:`configure` sets that
(and nothing that changes other jobs' results) on a session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Bucket:
    """Identity of a storage bucket, compared exactly."""

    scope: str
    scope_id: str
    bucket_id: str


# The bucket, field, metric name and result topic of the vehicle velocity relay.
DEFAULT_BUCKET = Bucket("groups", "vehicle-monitoring", "can-logger")
DEFAULT_FIELD = "velocity"
ENGINE_BUCKET = Bucket("groups", "vehicle-monitoring", "engine-logger")
ENGINE_FIELD = "rpm"
DEFAULT_METRIC = "velocity"
DEFAULT_RESULT_TOPIC = "velocity/avg"
CHANGE_FEED_TOPIC = "object-changes"
METRIC_TOPIC = "velocity"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the relay's expressions rely on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must write intermediate tables or stand-in topics put them
    here, never in a machine-local temporary folder.  A session running in
    local mode without the setting gets a fresh temporary folder (the only
    machine there is); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for intermediate output"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="telerelay-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
