"""A number for each row that stays the same however often the row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.storage import Workspace, cut_lineage

#: Rows of one file, in bits; the bits above tell files apart.
ROW_BITS = 36


def numbered(docs: DataFrame, work: Workspace, in_files: bool) -> DataFrame:
    """The rows of ``docs`` as ``input``, with a number of their own in ``row``.

    ``in_files`` says that ``docs`` is a selection from one table of files, without joins or
    repeated rows. Rows are then numbered by where they stand there, and nothing is copied. Any
    other input is written once, since its rows may come in another order when computed again.
    """
    if not (in_files and docs.inputFiles()):
        return work.write(docs.select(F.struct("*").alias("input"), F.monotonically_increasing_id().alias("row")), "rows")
    place = docs.metadataColumn("_metadata")
    placed = docs.select(F.struct("*").alias("input"), place["file_path"].alias("file"), place["row_index"].alias("at"))
    files = work.write(placed.select("file").distinct().select(
        "file", F.row_number().over(Window.orderBy("file")).cast("long").alias("file_no")), "files")
    # One short row for each file, a list that planning a scan holds in memory anyway.
    return placed.join(F.broadcast(files), "file").select(
        "input", (F.shiftleft("file_no", ROW_BITS) + F.col("at")).alias("row"))


def without(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The inputs of numbered ``rows`` but for those that ``marks`` (row, kept) does not keep."""
    # Written, so that Spark knows the size: it shuffles the texts only if the list is long.
    dropped = cut_lineage(marks.where(~F.col("kept")).select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("input.*")
