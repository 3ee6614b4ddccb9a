"""Landed CSV history exports: schema, station mapping, hourly times and conformed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.interactions import dew_point_estimate
from airshed.functions.levels import aqi_category_code
from airshed.functions.values import is_present, nan_to_null
from airshed.session import cut_lineage
from airshed.sources.tables import latest_per_key

# Columns of a history CSV export, in file order; all are nullable doubles.
CSV_COLUMNS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "temp", "rhum", "wspd", "pres", "aqi"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.DoubleType(), True) for c in CSV_COLUMNS])
HISTORY_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("station_code", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
    *CSV_SCHEMA.fields])
# CSV name of each pollutant column.
POLLUTANT_SOURCES = {"aqi": "aqi", "pm25": "pm2_5", "pm10": "pm10", "o3": "o3", "no2": "no2", "so2": "so2",
                     "co": "co"}
# CSV name of each weather column.
WEATHER_SOURCES = {"temperature": "temp", "humidity": "rhum", "pressure": "pres", "wind_speed": "wspd"}


def read_history_files(spark: SparkSession, path: str, columns=CSV_COLUMNS) -> DataFrame:
    """Every data line of the CSV files under ``path`` with its file's name and its place there, from 1 after the header.

    Spark may split a file over many tasks. A line's place is the number of lines in the blocks before its own, plus its
    place in the block. Values are found by the names in each file's own header, in any order and case; columns that a
    file lacks are null, and others are ignored. Empty and unreadable fields are null, and lines without any value stay.
    ``file_name`` is the file's path below ``path``, or the part after ``file_name=`` where folders are named so.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    raw = spark.read.text(path, recursiveFileLookup=not _named_by_folder(spark, folder))
    if "file_name" in raw.columns:
        name = F.col("file_name").cast("string")
    else:
        whole = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        name = F.substr(F.regexp_replace(whole, r"^\w+:(//[^/]*)?", ""), F.lit(len(folder.toUri().getPath()) + 2))
    # Stored once, so that places and counts come from the same split into blocks.
    lines = cut_lineage(raw.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("_line"),
        F.monotonically_increasing_id().alias("_at")))
    blocks = lines.groupBy("file_name", "_block").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"), F.min_by("_line", "_at").alias("_header"))
    w = Window.partitionBy("file_name").orderBy("_block")
    header = F.transform(F.split(F.translate("_header", '"\r\ufeff', ""), ","), lambda h: F.lower(F.trim(h)))
    blocks = blocks.select(
        "file_name", "_block", (F.sum("_n").over(w) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.first(header).over(w).alias("_names"))
    fields = F.split(F.translate("_line", '"\r', ""), ",")
    value = lambda c: F.get(F.col("_fields"), F.array_position("_names", c).cast("int") - 1)
    placed = lines.join(blocks, ["file_name", "_block"]).withColumns(
        {"line_no": F.col("_at") + F.col("_shift"), "_fields": fields})
    return placed.where("line_no > 0").select("file_name", "line_no", *[
        nan_to_null(F.trim(value(c)).try_cast("double")).alias(c) for c in columns])


def _named_by_folder(spark: SparkSession, folder) -> bool:
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "file_name=*")) or []) > 0


def read_history_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read landed history rows (one row per CSV data line) with the declared schema."""
    return spark.read.schema(HISTORY_ROWS_SCHEMA).parquet(path)


def assign_stations(history: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each file to a station by trimmed, lower-cased code; return (matched rows, unmatched files)."""
    codes = stations.select(F.col("station_code").alias("_code"), "station_id")
    d = history.withColumn("_norm", F.lower(F.trim(F.col("station_code"))))
    d = d.join(codes, d["_norm"] == codes["_code"], "left").drop("_code", "_norm")
    matched = d.where(F.col("station_id").isNotNull())
    unmatched = (d.where(F.col("station_id").isNull()).groupBy("file_name", "station_code")
                 .agg(F.count(F.lit(1)).alias("rows"), F.max("exported_at").alias("exported_at"))
                 .withColumn("reason", F.lit("unknown_station")))
    return matched, unmatched


def with_hourly_times(history: DataFrame) -> DataFrame:
    """Line i of an n-line file gets ``exported_at − (n − i)`` hours: the last line is the export time."""
    lines = history.groupBy("file_name").agg(F.max("line_no").alias("_n"))
    d = history.join(lines, "file_name", "left")
    return d.withColumn("datetime", F.timestamp_add("HOUR", F.col("line_no") - F.col("_n"),
                                                    F.col("exported_at"))).drop("_n")


def split_storable(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a time, and those without, which the keyed table can't hold, as dead letters with all their values."""
    lost = history.where("datetime is null").select(
        "file_name", "station_code", F.lit(1).cast("bigint").alias("rows"), "exported_at",
        F.lit("no_time").alias("reason"), F.to_json(F.struct(*history.columns)).alias("row"))
    return history.where("datetime is not null"), lost


def conform(history: DataFrame) -> DataFrame:
    """CSV values in feature-table form: −1 for gaps, pollutants rounded half to even, derived columns."""
    cols = {}
    for target, src in POLLUTANT_SOURCES.items():
        cols[target] = F.bround(F.when(is_present(src), F.col(src)).otherwise(F.lit(-1.0)), 0)
    for target, src in WEATHER_SOURCES.items():
        cols[target] = F.when(is_present(src), F.col(src)).otherwise(F.lit(-1.0))
    t, rh = nan_to_null("temp"), nan_to_null("rhum")
    cols["dew_point"] = dew_point_estimate(t, rh)
    cols["aqi_category_numeric"] = aqi_category_code(nan_to_null("aqi"), missing_values=())
    cols["data_quality"] = F.lit("valid")
    return history.withColumns(cols)


def resolve_overlaps(rows: DataFrame) -> DataFrame:
    """Per (station, time) keep the row of the latest export, then the larger file name."""
    return latest_per_key(rows, ["station_id", "datetime"], [F.col("exported_at").desc(), F.col("file_name").desc()])
