"""Dates taken from ``.../yyyy/MM/dd/<file>`` paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def folders(path: Column) -> tuple[Column, Column, Column]:
    """The three folders just above the file name (NULL when the path is shorter).

    Splitting on '/' and indexing from the end is linear in the path length,
    unlike an unanchored regular expression over the tail.
    """
    parts = F.split(path, "/")
    return tuple(F.try_element_at(parts, F.lit(i)) for i in (-4, -3, -2))


def day_folder(path: Column) -> Column:
    """The last three folders of a file path joined by '/', e.g. ``2021/02/03``.

    NULL when the path has fewer than three folders. Only the tail of the
    path is looked at, so the root (with a trailing slash, regex characters or
    a date of its own) never changes the result.
    """
    y, m, d = folders(path)
    return F.when(y.isNotNull(), F.concat_ws("/", y, m, d))


def folder_date(path: Column) -> Column:
    """The folder date as DATE, NULL unless the folders are ``yyyy/MM/dd`` of a real date."""
    y, m, d = folders(path)
    shaped = y.rlike(r"^[0-9]{4}$") & m.rlike(r"^[0-9]{2}$") & d.rlike(r"^[0-9]{2}$")
    return F.when(shaped, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def folder_date_text(path: Column) -> Column:
    """The folder date as text ``yyyy-MM-dd 00:00:00``; NULL for impossible dates."""
    return F.date_format(folder_date(path), "yyyy-MM-dd 00:00:00")


def folder_date_timestamp(path: Column) -> Column:
    """The folder date as TIMESTAMP_NTZ at midnight."""
    return folder_date(path).cast("timestamp_ntz")
