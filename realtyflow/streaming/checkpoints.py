"""How streams write their checkpoint logs."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def prepare_checkpoint(spark: SparkSession, checkpoint: str) -> None:
    """Let streams write logs on a local file system without starting other programs; call it before a stream starts.

    Spark's default asks ``readlink`` about every file it renames there, some
    thirty times for each micro-batch, which takes longer than reading a small
    file.  Other file systems and sessions with a setting of their own stay as they are.
    """
    if urlsplit(checkpoint).scheme in ("", "file") and spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, _PLAIN)
