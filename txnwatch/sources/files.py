"""Single named files written through Spark (report CSVs)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_single_text_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the ``line`` column, in ``line_no`` order, as ``folder/file_name``.

    The text goes to a staging folder made for this call, then its one part
    file is renamed over any file of the same name, so readers never see a
    half-written report. Only the staging folder is removed afterwards.
    """
    spark = lines.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(staging)
    jvm, stage_path, fs = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(parts[0], target, opts)
    fs.delete(stage_path, True)
    return f"{folder.rstrip('/')}/{file_name}"
