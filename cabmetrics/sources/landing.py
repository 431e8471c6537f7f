"""Landed monthly trip files.

Trips land as one Parquet file per month, named ``yellow_tripdata_YYYY-MM.parquet``. Older and
newer files use different layouts: ids as bigint or int, the payment code as bigint or double,
``airport_fee`` or ``Airport_fee``, and newer files add columns. A :class:`Landing` holds one
DataFrame per layout, each with a ``source_file`` column naming the file of every row, and
casts each layout to one schema before any union, so no file is read with a type it does not
have.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.schema import RAW_TRIP_SCHEMA, SOURCE_FILE
from cabmetrics.sources import fs

FILE_PREFIX = "yellow_tripdata_"
FILE_PATTERN = re.compile(r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$")


class MissingColumnError(ValueError):
    """Landed files lack a column that every load needs."""


class MissingFileError(FileNotFoundError):
    """A requested landed file or month is not there."""


def file_name(yyyymm: int) -> str:
    """Landed file name of a month given as YYYYMM."""
    return f"{FILE_PREFIX}{yyyymm // 100:04d}-{yyyymm % 100:02d}.parquet"


def file_month(name: Column | str = SOURCE_FILE) -> Column:
    """The YYYYMM a landed file is named for, as an int column (NULL if the name differs)."""
    c = F.col(name) if isinstance(name, str) else name
    pattern = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"
    year = F.regexp_extract(c, pattern, 1)
    month = F.regexp_extract(c, pattern, 2)
    return F.when(year != "", (year.cast("int") * 100 + month.cast("int")))


def canonical_raw(df: DataFrame) -> DataFrame:
    """The nine raw trip columns in their canonical types, plus ``source_file`` if present.

    Ids become bigint, a double payment code becomes bigint when integral and NULL otherwise,
    amounts double. Column names match case-insensitively. A file that lacks one of the nine
    columns is of a layout that can't be loaded, and raises :class:`MissingColumnError`.
    """
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    names = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [f.name for f in RAW_TRIP_SCHEMA.fields if f.name.lower() not in names]
    if missing:
        raise MissingColumnError(f"landed trips lack the columns {', '.join(missing)}")
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        key = field.name.lower()
        src = F.col(names[key])
        if field.name == "payment_type":
            cols.append(_integral_code(src, types[key]).alias(field.name))
        else:
            cols.append(src.cast(field.dataType).alias(field.name))
    if SOURCE_FILE in names:
        cols.append(F.col(names[SOURCE_FILE]).alias(SOURCE_FILE))
    return df.select(*cols)


def _integral_code(c: Column, data_type: T.DataType) -> Column:
    """A code as bigint: integral numbers as they are, 1.0 as 1, anything else NULL."""
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c == F.floor(c), c.cast("bigint"))
    if isinstance(data_type, T.StringType):
        return F.trim(c).try_cast("bigint")
    return c.cast("bigint")


def _read_files(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    """Read landed files of one layout, naming each row's file in ``source_file``."""
    return spark.read.schema(schema).parquet(*paths).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))


class Landing:
    """A set of landed monthly trip files, in one or more layouts."""

    def __init__(
        self,
        layouts: Sequence[DataFrame],
        files: Iterable[str] | None = None,
        root: str | None = None,
    ):
        if not layouts:
            raise ValueError("a landing needs at least one layout")
        for layout in layouts:
            if SOURCE_FILE not in layout.columns:
                raise ValueError(f"each layout needs a {SOURCE_FILE} column")
        self.layouts = list(layouts)
        self._files = None if files is None else sorted(set(files))
        self._root = root
        self._groups: list[tuple[T.StructType, list[str]]] | None = None

    @classmethod
    def from_tables(cls, *tables: DataFrame) -> Landing:
        """Landed files given as tables of rows, each with a ``source_file`` column."""
        return cls(list(tables))

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> Landing:
        """Landed files in a folder. Files are grouped by layout from their footers only."""
        names = [n for n in fs.list_names(spark, root, FILE_PREFIX + "*.parquet") if FILE_PATTERN.match(n)]
        if not names:
            raise MissingFileError(f"no landed trip files in {root}")
        paths = [root.rstrip("/") + "/" + name for name in names]
        # one footer per file, read concurrently: object stores answer slowly but in parallel
        with ThreadPoolExecutor(max_workers=min(16, len(paths))) as pool:
            schemas = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
        groups: dict[str, tuple[T.StructType, list[str]]] = {}
        for path, schema in zip(paths, schemas):
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
        layouts = [_read_files(spark, schema, paths) for schema, paths in groups.values()]
        landing = cls(layouts, names, root)
        landing._groups = list(groups.values())
        return landing

    def file_names(self) -> list[str]:
        """Names of all landed files (a small distinct query for table-backed landings)."""
        if self._files is not None:
            return list(self._files)
        names = reduce(
            DataFrame.unionByName, [t.select(SOURCE_FILE) for t in self.layouts]
        ).distinct()
        return sorted(r[0] for r in names.collect())

    def require(self, names: Iterable[str]) -> None:
        """Raise :class:`MissingFileError` unless every named file has landed."""
        wanted = sorted(set(names))
        if self._files is not None:
            present = set(self._files)
        elif len(wanted) == 1:
            # one file: stop at its first row
            probe = reduce(
                DataFrame.unionByName,
                [t.select(SOURCE_FILE).where(F.col(SOURCE_FILE) == wanted[0]).limit(1) for t in self.layouts],
            )
            present = set(wanted) if probe.limit(1).count() > 0 else set()
        else:
            found = reduce(
                DataFrame.unionByName,
                [t.select(SOURCE_FILE).where(F.col(SOURCE_FILE).isin(wanted)) for t in self.layouts],
            ).distinct()
            present = {r[0] for r in found.collect()}
        missing = [n for n in wanted if n not in present]
        if missing:
            raise MissingFileError(f"no landed file named {', '.join(missing)}")

    def file(self, name: str) -> DataFrame:
        """Rows of one landed file with the file's own schema, ``source_file`` dropped."""
        if self._root is not None:
            if name not in (self._files or []):
                raise MissingFileError(f"no landed file named {name}")
            spark = self.layouts[0].sparkSession
            return spark.read.parquet(self._root.rstrip("/") + "/" + name)
        for layout in self.layouts:
            rows = layout.where(F.col(SOURCE_FILE) == name)
            if rows.limit(1).count() > 0:
                return rows.drop(SOURCE_FILE)
        raise MissingFileError(f"no landed file named {name}")

    def raw(self, files: Iterable[str] | None = None) -> DataFrame:
        """The nine raw trip columns of the chosen files (all by default) with ``source_file``.

        Each layout is cast before the union.
        """
        parts = []
        chosen = None if files is None else sorted(set(files))
        if self._groups is not None and chosen is not None:
            # a folder: read only the chosen files, each with its layout's schema
            spark = self.layouts[0].sparkSession
            for schema, paths in self._groups:
                picked = [p for p in paths if p.rsplit("/", 1)[-1] in chosen]
                if picked:
                    parts.append(canonical_raw(_read_files(spark, schema, picked)))
            if not parts:
                raise MissingFileError(f"no landed file named {', '.join(chosen)}")
            return reduce(DataFrame.unionByName, parts)
        for layout in self.layouts:
            part = layout if chosen is None else layout.where(F.col(SOURCE_FILE).isin(chosen))
            parts.append(canonical_raw(part))
        return reduce(DataFrame.unionByName, parts)

    def months(self, months: Iterable[int]) -> DataFrame:
        """Raw trips of the files for ``months`` (YYYYMM) tagged with the file's month.

        A month without a landed file raises :class:`MissingFileError`.
        """
        names = [file_name(int(m)) for m in months]
        self.require(names)
        rows = self.raw(names)
        return rows.withColumn("month", file_month(SOURCE_FILE)).drop(SOURCE_FILE)

    def month_rows(self, yyyymm: int) -> DataFrame:
        """Raw trips of one month's file with ``source_file``; raises if the file is missing."""
        name = file_name(int(yyyymm))
        self.require([name])
        return self.raw([name])

    def merged(self) -> DataFrame:
        """Every column of every layout in one table.

        Names match case-insensitively and take the first layout's spelling; where layouts
        disagree on a type the wider one holds; a column a file lacks reads as NULL;
        ``source_file`` comes last.
        """
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), self.layouts)
        cols = [c for c in merged.columns if c != SOURCE_FILE] + [SOURCE_FILE]
        return merged.select(*cols)


def read_landed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The nine raw trip columns of some landed files, each read with its own layout."""
    return Landing([_read_files(spark, spark.read.parquet(p).schema, [p]) for p in paths]).raw()


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed trip files whose layouts may differ as one table of all their columns.

    Each file is read with its own schema and the files are unioned by name (case-insensitive):
    a column a file lacks is NULL, and where types differ the wider one holds. Unlike the
    Parquet reader's schema merging, integer and floating columns of different widths merge.
    """
    if not paths:
        raise ValueError("no paths given")
    frames = [
        spark.read.parquet(p).withColumn(SOURCE_FILE, F.col("_metadata.file_name")) for p in paths
    ]
    return Landing(frames).merged()


def read_months(spark: SparkSession, root: str, months: Iterable[int]) -> DataFrame:
    """Raw trips of the landed files for ``months`` (YYYYMM) in ``root``, tagged by month."""
    return Landing.from_folder(spark, root).months(months)
