"""Rows kept by the filtering operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows with a null ``doc_id`` stay."""
    ids = dropped.select("doc_id")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
