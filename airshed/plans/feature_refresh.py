"""Stored lag and change features, brought up to date after late or corrected readings.

A reading changes features of its own station only, and only from its own time on. So each station in a batch is
computed again from the earliest reading in the batch, with as many rows before it as the features there reach back to,
and only rows that differ from the stored ones are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.values import is_present
from airshed.operators.features import CHANGE_COLUMNS, DEEPEST_LAG, VALUE_FEATURES, value_features
from airshed.schema import SERIES_KEY, TIME_COL
from airshed.session import cut_lineage
from airshed.sources.feature_table import FeatureTable
from airshed.sources.tables import latest_per_key

KEY = [SERIES_KEY, TIME_COL]
REVISION = "revision"
FIRST = "_first"


def create_value_features(spark: SparkSession, path: str) -> FeatureTable:
    """A keyed table of lag and change features, in which later revisions of a row win."""
    types = {SERIES_KEY: T.LongType(), TIME_COL: T.TimestampNTZType(), REVISION: T.LongType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in [*KEY, *VALUE_FEATURES, REVISION]])
    return FeatureTable(spark, path).create(schema, key=KEY, event_time=TIME_COL, order=[REVISION], name="value_features",
                                            description="Lags and changes of each station's readings")


def rows_to_compute(current: DataFrame, firsts: DataFrame) -> DataFrame:
    """Readings from each station's ``_first`` time on, and those before it that their features reach back to.

    These are the deepest lag's readings and, as changes are filled forward, each measure's last known value.
    """
    d = current.select(*KEY, *CHANGE_COLUMNS).join(firsts, SERIES_KEY)
    earlier = d.where(F.col(TIME_COL) < F.col(FIRST))
    lagged = latest_per_key(earlier.select(*KEY), [SERIES_KEY], [F.col(TIME_COL).desc()], DEEPEST_LAG)
    reach = lagged.groupBy(SERIES_KEY).agg(F.min(TIME_COL).alias("_lagged"))
    known = earlier.groupBy(SERIES_KEY).agg(
        *[F.max(F.when(is_present(c), F.col(TIME_COL))).alias(f"_known_{c}") for c in CHANGE_COLUMNS])
    start = reach.join(known, SERIES_KEY).select(
        SERIES_KEY, F.least("_lagged", *[f"_known_{c}" for c in CHANGE_COLUMNS]).alias("_start"))
    return d.join(start, SERIES_KEY, "left").where(F.col(TIME_COL) >= F.coalesce("_start", FIRST)).drop("_start")


def features_digest() -> Column:
    """The same 128 bits for rows whose features are all equal; null equals null, NaN equals NaN and 0 equals -0.

    Hashes pass over nulls, so they also take in which features are null.
    """
    values = [*[F.isnull(c) for c in VALUE_FEATURES], *VALUE_FEATURES]
    return F.struct(F.xxhash64(F.lit(0), *values).alias("low"), F.xxhash64(F.lit(1), *values).alias("high"))


def refresh_features(table: FeatureTable, current: DataFrame, batch: DataFrame) -> DataFrame:
    """Write the features that a batch of readings adds or changes, and return them with ``change``: new or changed.

    ``current`` holds the current readings, the batch's included. Each call writes a revision of its own and compares
    with what is stored, so a call repeated after a failure, or with the same batch, writes only what is still missing.
    """
    firsts = cut_lineage(batch.groupBy(SERIES_KEY).agg(F.min(TIME_COL).alias(FIRST)))
    fresh = value_features(cut_lineage(rows_to_compute(current, firsts))).where(F.col(TIME_COL) >= F.col(FIRST))
    log = table.read_log()
    revision = (log.agg(F.max(REVISION)).first()[0] or 0) + 1
    # Digests are compared, so the stored features pass no shuffle.
    reached = log.select(*KEY, REVISION, features_digest().alias("_stored")).join(firsts, SERIES_KEY).where(
        F.col(TIME_COL) >= F.col(FIRST))
    stored = latest_per_key(reached, KEY, [F.col(REVISION).desc()]).select(*KEY, "_stored")
    known = F.col("_stored").isNotNull()
    changes = cut_lineage(fresh.join(stored, KEY, "left").where(~known | (features_digest() != F.col("_stored"))).select(
        *KEY, F.when(known, "changed").otherwise("new").alias("change"), *VALUE_FEATURES))
    table.upsert(changes.withColumn(REVISION, F.lit(revision)), batch_id=f"revision-{revision}")
    return changes
