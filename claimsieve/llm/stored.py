"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsieve.plans.workspace import shared_root


def store(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write df as Parquet below spark.checkpoint.dir and return the written table.

    This cuts the lineage, so lost executors cost no recomputation, and later
    reads share one computation. Spark knows the size of a written table, so
    it broadcasts it in a join only below spark.sql.autoBroadcastJoinThreshold
    and else plans a shuffle join, whose skewed partitions it can split. The
    folder is new for each call and stays until the cluster cleans it up. With
    partition_by it has one sub-folder for each value of these columns.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/claimsieve/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
