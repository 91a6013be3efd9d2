"""Text and delivery-path helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(c: str | Column) -> Column:
    """Trim white space and collapse inner runs to one space; case and accents kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def file_folder(path: str | Column = "source_file") -> Column:
    """The ``YYYY/MM`` folder of a delivery path ``root/YYYY/MM/name.parquet``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(\d{4}/\d{2})/[^/]*$", 1)


def file_name(path: str | Column = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def file_district(path: str | Column = "source_file") -> Column:
    """District number after ``d`` at the start of the file name."""
    return F.regexp_extract(file_name(path), r"^d(\d+)_", 1).cast("int")


def file_date(path: str | Column = "source_file") -> Column:
    """Reading date ``YYYY_MM_DD`` encoded in the file name."""
    text = F.regexp_extract(file_name(path), r"_(\d{4}_\d{2}_\d{2})_c\d+", 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy_MM_dd")


SECOND_DELIVERY_SUFFIX = "_r1.parquet"


def is_second_delivery(path: str | Column = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(SECOND_DELIVERY_SUFFIX)


def first_delivery_name(path: str | Column = "source_file") -> Column:
    """File name of the first delivery a second delivery repeats (``_r1`` removed)."""
    return F.regexp_replace(file_name(path), r"_r1\.parquet$", ".parquet")


def in_folders(folders: tuple[str, ...], path: str | Column = "source_file") -> Column:
    """True when the path lies directly in one of the folders (``startswith`` reaches the
    Parquet scan as a pushed filter)."""
    p = F.col(path) if isinstance(path, str) else path
    cond: Column | None = None
    for folder in folders:
        prefix = folder.rstrip("/") + "/"
        name = F.substring_index(p, "/", -1)
        test = p.startswith(prefix) & (F.length(p) - F.length(name) == len(prefix))
        cond = test if cond is None else cond | test
    return F.lit(False) if cond is None else cond
