"""Scoring requests in the split JSON layout ``{"dataframe_split": {"columns": [...], "data": [[...]]}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_SCHEMA = "struct<dataframe_split: struct<columns: array<string>, data: array<array<double>>>>"


def parse_split_requests(requests: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """One row per data row: ``request_id, row_index, features`` (column name -> value, JSON null as null).

    A data row whose length differs from the column list yields no row.
    """
    parsed = requests.select(F.col(id_col).alias("request_id"),
                             F.from_json(F.col(json_col), SPLIT_SCHEMA).alias("r"))
    rows = parsed.select("request_id", F.col("r.dataframe_split.columns").alias("columns"),
                         F.posexplode("r.dataframe_split.data").alias("row_index", "values"))
    return rows.where(F.size("values") == F.size("columns")).select(
        "request_id", F.col("row_index").cast("int"), F.map_from_arrays("columns", "values").alias("features"))


def build_split_requests(rows: DataFrame, id_col: str, order_col: str, columns: list[str]) -> DataFrame:
    """Serialise rows into one split-layout request per ``id_col`` value, rows in ``order_col`` order."""
    packed = rows.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"),
                                             F.array(*[F.col(c).cast("double") for c in columns]).alias("_v"))))
        .alias("_rows"))
    body = F.struct(F.struct(F.array(*[F.lit(c) for c in columns]).alias("columns"),
                             F.transform("_rows", lambda r: r["_v"]).alias("data")).alias("dataframe_split"))
    return packed.select(F.col(id_col).alias("request_id"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("request"))
