"""Readers for the raw tables.

Every reader applies a declared schema. Parquet is the default format; the
tick and futures readers also take CSV with a header, the format those feeds
are usually delivered in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from quantlake.sources import schemas
from quantlake.sources.csv_files import FILE, LINE, read_csv_files


def _as_type(column: Column, kind: T.DataType) -> Column:
    """Text as ``kind``, NULL where it does not parse. Whole numbers may be written as ``100.0``."""
    parsed = column.try_cast(kind)
    return F.coalesce(parsed, column.try_cast("double").try_cast(kind)) if isinstance(kind, T.IntegralType) else parsed


def _read(spark: SparkSession, path: str, schema, fmt: str, fill: bool = False) -> DataFrame:
    """The declared columns of a table. CSV columns are found by name in each file's own header.

    Declared columns that no CSV file has are left out, or NULL with ``fill``.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        frame = read_csv_files(spark, path, schema.names)
        return frame.select(*[
            _as_type(F.col(f.name) if f.name in frame.columns else F.lit(None).cast("string"), f.dataType).alias(f.name)
            for f in schema if fill or f.name in frame.columns])
    raise ValueError(f"unsupported format {fmt!r}")


def read_tick_files(spark: SparkSession, path: str, kind: str, files: DataFrame | None = None) -> DataFrame:
    """Plain ``trade`` or ``quote`` CSV files as a tick table; only the columns of the market data are needed.

    What the files do not say is told per file: ``files`` has ``path`` (as Spark's
    ``_metadata.file_path`` gives it), ``symbol`` and ``session_date``. Without it, the
    files lie in folders ``symbol=<s>/session_date=<d>``. Without a column ``seq`` the
    lines of a file count as arriving in their order.
    """
    schema = {"trade": schemas.TRADE_TICKS, "quote": schemas.QUOTE_TICKS}[kind]
    told = ["symbol", "session_date"] if files is not None else []
    frame = read_csv_files(spark, path, [n for n in schema.names if n not in told])
    if files is not None:
        frame = frame.join(F.broadcast(files.select(F.col("path").alias(FILE), *told)), FILE)
    columns = []
    for f in schema:
        if f.name == "seq" and "seq" not in frame.columns:
            columns.append(F.col(LINE).alias("seq"))
        elif f.name in told:
            columns.append(F.col(f.name))
        else:
            value = F.col(f.name) if f.name in frame.columns else F.lit(None).cast("string")
            columns.append(_as_type(value, f.dataType).alias(f.name))
    return frame.select(*columns)


def read_trade_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.TRADE_TICKS, fmt)


def read_quote_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.QUOTE_TICKS, fmt)


def read_fut_contracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.FUT_CONTRACTS, fmt, fill=True)


def read_fut_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.FUT_PRICES, fmt, fill=True)


def read_auction_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.AUCTION_PAYLOADS).parquet(path)


def read_auction_closes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.AUCTION_CLOSES).parquet(path)


def read_wi_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WI_QUOTES).parquet(path)


def response_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Whole response files below ``folder`` as payload rows, in one go or as a stream.

    Files lie in ``feed=<f>/requested_type=<t>/version=<yyyyMMddTHHmmss.ffffff>/`` under
    any name. Spark leaves out files of no bytes; see :func:`listed_responses`.
    """
    files = reader.option("wholetext", True).option("recursiveFileLookup", True).format("text").load(folder)
    return _keyed_by_folder(files.select("value", F.col("_metadata.file_path").alias("path")))


def listed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The payload key of every response file below ``folder``, empty files included, with an empty body."""
    paths = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    return _keyed_by_folder(spark.createDataFrame([("", p) for p in paths], "value string, path string"))


def _keyed_by_folder(files: DataFrame) -> DataFrame:
    def name(place: int) -> Column:
        return F.regexp_extract("path", "feed=([^/]*)/requested_type=([^/]*)/version=([^/]*)/[^/]*$", place)

    return files.select(name(1).alias("feed"), name(2).alias("requested_type"),
                        F.try_to_timestamp(name(3), F.lit("yyyyMMdd'T'HHmmss.SSSSSS")).alias("version"),
                        F.col("value").alias("body")).where("version is not null")


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All landed response files, empty ones too, with the columns of ``auction_payloads``."""
    found = response_files(spark.read, folder)
    key = ["feed", "requested_type", "version"]
    return found.unionByName(listed_responses(spark, folder).join(found.select(*key), key, "left_anti"))


def land_responses(payloads: DataFrame, folder: str) -> None:
    """Writes each payload row as a text file of its own in the folders that ``response_files`` reads."""
    (payloads.select("feed", "requested_type", F.date_format("version", "yyyyMMdd'T'HHmmss.SSSSSS").alias("version"), "body")
     .write.mode("append").option("maxRecordsPerFile", 1).partitionBy("feed", "requested_type", "version").text(folder))


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
