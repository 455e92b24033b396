"""JSON export of result rows, NULL fields kept, the way results leave the service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def as_json_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """``key, json``: one JSON object per row with one member per column, NULLs as null."""
    return df.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("json"))


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as one JSON-lines folder (one document per line) at a fresh ``path``."""
    writer = df.write.mode("errorifexists")
    for k, v in JSON_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(path)
