"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in spark.checkpoint.dir,
never under a machine-local temporary folder. A job's folder depends only on
the job and its input folder, so a rerun or a restart finds its own earlier
output and replaces or resumes it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; jobs that write need it set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for jobs that write")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for one job over one input folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/claimsieve/jobs/{job}/{key}"
