"""Reports agree with the row counts of the jobs they describe."""

from airshed.jobs import cleaning, features


def _per_station(df):
    return {r.station_id: r["count"] for r in df.groupBy("station_id").count().collect()}


def test_feature_summary_counts_match(spark, root):
    cleaned = _per_station(cleaning.readings_clean(spark, root))
    engineered_df = features.features_engineer(spark, root)
    engineered = _per_station(engineered_df)
    summary = features.feature_summary(spark, root).collect()
    assert {r.station_id: r.rows_in for r in summary} == cleaned
    assert {r.station_id: r.rows_out for r in summary if r.rows_out} == engineered
    assert all(r.rows_dropped == r.rows_in - r.rows_out for r in summary)
    assert {r.columns_out for r in summary} == {len(engineered_df.columns)}


def test_audit_final_rows_match_cleaned(spark, root):
    cleaned = _per_station(cleaning.readings_clean(spark, root))
    audit = cleaning.cleaning_audit(spark, root).collect()
    final = {r.station_id: r.rows_out for r in audit if r.step == 12}
    assert {k: v for k, v in final.items() if v} == cleaned
    for r in audit:
        assert r.rows_out <= r.rows_in


def test_complete_row_condition_matches_row_by_row(spark):
    import math

    from airshed.operators.features import complete_row_condition
    inf, nan = float("inf"), float("nan")
    # Made-up rows covering each way a value can be missing or non-finite.
    rows = [(1, 2.0, "a", 1e308), (2, None, "b", 1.0), (3, 1.0, None, 1.0), (None, 1.0, "c", 1.0),
            (5, nan, "d", 1.0), (6, inf, "e", 1.0), (7, 1.0, "f", -inf), (8, -0.0, "g", 1e308)]
    df = spark.createDataFrame(rows, "a bigint, b double, c string, d double")
    got = sorted(r.a for r in df.where(complete_row_condition(df)).collect())

    def ok(r):
        return all(v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) for v in r)
    assert got == sorted(r[0] for r in rows if ok(r))


def test_features_are_made_from_stored_cleaned_readings(spark, tmp_path):
    """Looking for long series counts the cleaned readings, so they must not be cleaned again for it."""
    from pyspark.sql import functions as F

    from airshed.schema import POLLUTANTS, WEATHER
    rows = spark.range(60).select(
        F.lit(1).cast("long").alias("station_id"), F.col("id").alias("ingest_seq"),
        F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id))").alias("datetime"),
        *[(F.lit(20.0) + F.col("id") % 7).alias(c) for c in ["aqi", *POLLUTANTS, *WEATHER]])
    rows.write.parquet(str(tmp_path / "station_readings.parquet"))
    for job in (features.features_engineer, features.feature_summary):
        assert "Join" not in job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
