"""CSV export and import of listing and feature tables.

The export is UTF-8 with a header and a fixed column order.  List columns are
joined with ``|``.  Empty strings and empty lists are written as empty fields,
so they read back as null.  Reading never infers: the header is checked for
the required columns, then the file is read with the declared types of the
columns it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.schemas import LISTING
from lotwise.session import first_line, is_directory, list_files, path_exists

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

LIST_SEPARATOR = "|"
#: Times are written in full; by default Spark would cut them to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def csv_schema(schema: T.StructType) -> T.StructType:
    """The schema of ``schema`` as stored in CSV: list columns become joined text."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType)
                                       else f.dataType, True) for f in schema.fields])


LISTING_CSV = csv_schema(LISTING)
REQUIRED_LISTING_COLUMNS = ["listing_id", "source_site", "url", "price_lkr"]


def write_csv(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write ``columns`` of ``df`` in that order as CSV with a header, replacing ``path``."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, T.ArrayType):
            col = F.array_join(col, LIST_SEPARATOR)
        if isinstance(dtype, (T.ArrayType, T.StringType)):
            col = F.nullif(col, F.lit(""))
        out.append(col.alias(name))
    df.select(*out).write.mode("overwrite").options(**CSV_OPTIONS).option("timestampNTZFormat", TIME_FORMAT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             required: list[str]) -> DataFrame:
    """Read a CSV export with declared types; fail if a required column is absent.

    A missing path fails in the header read.  Columns are typed by name from
    ``schema``, so a file whose columns are reordered still reads correctly;
    columns unknown to ``schema`` are read as text.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"CSV at {path} lacks required columns: {missing}")
    known = {f.name: f.dataType for f in schema.fields}
    typed = T.StructType([T.StructField(c, known.get(c, T.StringType()), True) for c in header])
    return (spark.read.schema(typed).options(**CSV_OPTIONS).option("enforceSchema", "false")
            .csv(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType = LISTING_CSV,
                required: list[str] = REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Read one site's export, a CSV file or a folder of them, into the columns of ``schema``.

    Each file's own header says what its columns are, so files may order them
    differently.  Names match without regard to case and outer white space.
    Columns that a file lacks are null, and those that ``schema`` lacks are left
    out.  A missing export, a file without one of the ``required`` columns, or
    one that names a column twice is an error.
    """
    if not path_exists(spark, path):
        raise ValueError(f"no export at {path}")
    files = [f for f in list_files(spark, path) if not f.rsplit("/", 1)[1].startswith(("_", "."))] if is_directory(spark, path) else [path]
    alike: dict[str | None, list[str]] = {}
    for file in files:
        alike.setdefault(first_line(spark, file), []).append(file)
    alike.pop(None, None)  # files without a single line
    if not alike:
        raise ValueError(f"the export at {path} is empty")
    found = None
    for same in alike.values():  # one scan for each kind of header, however many files there are
        header = spark.read.options(**CSV_OPTIONS).option("header", "false").csv(same[0]).first()
        names = [(name or "").strip().lower() for name in header]
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"the export file {same[0]} lacks required columns: {missing}")
        twice = sorted({c for c in names if c in schema.fieldNames() and names.count(c) > 1})
        if twice:
            raise ValueError(f"the export file {same[0]} names columns more than once: {twice}")
        places = [f"_{i}" for i in range(len(names))]
        typed = T.StructType([T.StructField(p, schema[n].dataType if n in schema.fieldNames() else T.StringType()) for p, n in zip(places, names)])
        rows = spark.read.schema(typed).options(**CSV_OPTIONS).csv(same).select(
            *[F.col(places[names.index(f.name)]).alias(f.name) if f.name in names
              else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        found = rows if found is None else found.unionByName(rows)
    return found
