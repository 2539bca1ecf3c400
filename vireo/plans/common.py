"""Shared plumbing of the jobs: output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vireo.session import claim_output, scratch_dir


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's output folder (claimed for the job), or a fresh one under the checkpoint directory."""
    return claim_output(spark, out_dir.rstrip("/") if out_dir else scratch_dir(spark, name))
