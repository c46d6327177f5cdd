"""Decide what to do with every received file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.operators.drift import header_audit, header_names
from marginlane.sources.csv_feeds import first_lines


def load_decisions(files: DataFrame, runs: DataFrame) -> DataFrame:
    """``file_uri``, ``failed_runs`` and ``decision`` of each file, from the runs that took it up.

    A file is DONE once a run succeeded, and waits while one is running. It is
    skipped if another file of its kind brought the same content. What was only
    tried is loaded again. Succeeded content is summed up per hash first, so
    content delivered very often isn't joined with itself.
    """
    loaded = runs.where("status = 'SUCCEEDED' AND payload_hash IS NOT NULL").groupBy("source_object", "payload_hash").agg(
        F.min("uri").alias("least"), F.max("uri").alias("most")
    )
    tried = files.select("file_uri", "source_object").join(runs.select(F.col("uri").alias("file_uri"), "status", "payload_hash"), "file_uri", "left")
    elsewhere = (F.col("least") != F.col("file_uri")) | (F.col("most") != F.col("file_uri"))
    state = tried.join(loaded, ["source_object", "payload_hash"], "left").groupBy("file_uri").agg(
        F.count_if(F.col("status").isin("FAILED", "PARTIAL")).alias("failed_runs"),
        F.when(F.count_if(F.col("status") == "SUCCEEDED") > 0, "DONE")
        .when(F.count_if(F.col("status") == "RUNNING") > 0, "WAIT")
        .when(F.count_if(elsewhere) > 0, "SKIP")
        .when(F.count("status") > 0, "RELOAD")
        .otherwise("LOAD")
        .alias("decision"),
    )
    return state


def file_load_plan(files: DataFrame, paths: str | Sequence[str], runs: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per received file: whether to load it, and whether its header lets it past bronze.

    ``files`` lists them with ``file_uri``, ``source_object``, ``received_at`` and
    the ``path`` where each lies; ``paths`` says where to look for them. Only header lines are
    read, so the plan costs the same however long the files are. A file without
    a header line, or one that isn't there, counts as one unnamed column.
    """
    lines = first_lines(files.sparkSession, paths).select(F.col("file_path").alias("path"), "line")
    headed = files.join(lines, "path", "left").select(
        "file_uri", F.lit(None).cast("string").alias("run_id"), "source_object", "received_at", F.coalesce("line", F.lit("")).alias("header_line")
    )
    actions = header_audit(headed, contracts).select("file_uri", F.col("action").alias("header_action"))
    columns = headed.select("file_uri", "source_object", F.size(header_names(F.col("header_line"))).alias("header_columns"))
    return columns.join(actions, "file_uri").join(load_decisions(files, runs), "file_uri").select(
        "file_uri", "source_object", "header_columns", "header_action", "failed_runs", "decision"
    )
