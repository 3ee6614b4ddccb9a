"""Training-set, model, evaluation and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.sql import CURRENT_READINGS, nn
from airshed.ml import datasets as ds
from airshed.ml import models as md
from airshed.operators import labels as lb
from airshed.operators.cleaning import clean_readings
from airshed.schema import DEFAULT_AS_OF, IMPUTED_FLAGS, POLLUTANTS, WEATHER
from airshed.session import cut_lineage, store, work_dir
from airshed.sources.tables import load_current_readings


def model_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned readings with calendar and lag features, the next-reading label and the time split."""
    cleaned = store(clean_readings(load_current_readings(spark, root), as_of=as_of))
    return cut_lineage(ds.supervised_rows(cleaned))


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """A pooled random forest for next-reading AQI, scored on every station's chronological hold-out."""
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    model = md.fit(md.forest(), rows.where("split = 'train'"), features)
    return md.score(model, rows.where("split = 'test'"))


def boosted_trees_model(spark: SparkSession, root: str) -> DataFrame:
    """A pooled gradient-boosted tree model for next-reading AQI, scored on the chronological hold-out."""
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    model = md.fit(md.boosted_trees(), rows.where("split = 'train'"), features)
    return md.score(model, rows.where("split = 'test'"))


LABEL_INPUT = ["station_id", "datetime", "aqi", *POLLUTANTS, *WEATHER, *IMPUTED_FLAGS]


def _labelled(spark: SparkSession, root: str, horizon: int = 1) -> DataFrame:
    cur = load_current_readings(spark, root).select(*LABEL_INPUT)
    return lb.single_step_labels(cur, horizon)


def _labelled_split(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_readings(spark, root).select(*LABEL_INPUT)
    return lb.labelled_split(cur)


def single_step_labels(spark: SparkSession, root: str, horizon: int = 1) -> DataFrame:
    """Each reading with the AQI ``horizon`` readings later in its station as its label."""
    return _labelled(spark, root, horizon).select("station_id", "datetime", "aqi", "label")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows split by time per station: the last fifth is the test set."""
    return _labelled_split(spark, root).select("station_id", "datetime", "position", "split")


def time_series_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Labelled rows assigned to expanding-window folds per station."""
    return lb.time_series_folds(_labelled(spark, root), k).select("station_id", "datetime", "fold", "position",
                                                                   "role")


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of past feature vectors per station and split, each with a later AQI label."""
    split = _labelled_split(spark, root)
    return lb.sequence_windows(split).select("station_id", "datetime", "split", "window", "label")


ZERO_VARIANCE_CANDIDATES = ["latitude", "longitude", *POLLUTANTS, *WEATHER, *IMPUTED_FLAGS]


def zero_variance_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature columns that are constant within a station."""
    return lb.zero_variance_columns(load_current_readings(spark, root), ZERO_VARIANCE_CANDIDATES)


SELECTION_FEATURES = [*POLLUTANTS, *WEATHER, *IMPUTED_FLAGS]
STANDARDIZE_FEATURES = lb.SEQUENCE_FEATURES


def _train_split(spark: SparkSession, root: str) -> DataFrame:
    return _labelled_split(spark, root)


def top_feature_selection(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Candidate features ranked by univariate F statistic against the next-reading AQI on train rows."""
    from airshed.ml.selection import top_features
    train = _train_split(spark, root).where("split = 'train'")
    return top_features(train, SELECTION_FEATURES, "label", k)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Features centred and scaled by pooled train-row mean and population deviation."""
    from airshed.ml.selection import fit_standardizer, standardize
    rows = _train_split(spark, root)
    stats = fit_standardizer(rows.where("split = 'train'"), STANDARDIZE_FEATURES)
    out = standardize(rows, stats)
    return out.select("station_id", "datetime", "split", *[f"z_{c}" for c in STANDARDIZE_FEATURES])


def training_set_build(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pooled, labelled, time-split training table from cleaned, fully engineered readings."""
    from airshed.operators.features import engineer_features
    cleaned = store(clean_readings(load_current_readings(spark, root), as_of=as_of))
    engineered = engineer_features(cleaned)
    return lb.labelled_split(engineered, counted=cleaned).drop("_n_train")


_LABELLED_SQL = f"""{CURRENT_READINGS},
 lab AS (SELECT * FROM (SELECT *, lead(aqi) OVER (PARTITION BY station_id ORDER BY datetime) AS label,
   row_number() OVER (PARTITION BY station_id ORDER BY datetime) AS position,
   count(*) OVER (PARTITION BY station_id) AS n_all FROM cur) x WHERE position < n_all),
 spl AS (SELECT *, CASE WHEN position > n_all - 1 - ceil(0.2 * (n_all - 1)) THEN 'test' ELSE 'train' END AS split,
   n_all - 1 AS n FROM lab)"""

SINGLE_STEP_LABELS_SQL = f"WITH {_LABELLED_SQL}\nSELECT station_id, datetime, aqi, label FROM lab"

CHRONOLOGICAL_SPLIT_SQL = f"WITH {_LABELLED_SQL}\nSELECT station_id, datetime, CAST(position AS BIGINT) AS position, split FROM spl"

TIME_SERIES_FOLDS_SQL = f"""WITH {_LABELLED_SQL},
 f AS (SELECT *, position - 1 AS p, n // 6 AS t, unnest(range(0, 5)) AS fold FROM spl WHERE n // 6 > 0)
SELECT station_id, datetime, CAST(fold AS INTEGER) AS fold, CAST(p AS BIGINT) AS position,
  CASE WHEN p < n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f WHERE p < n - (5 - fold) * t + t"""

ZERO_VARIANCE_COLUMNS_SQL = f"WITH {CURRENT_READINGS},\n z AS (" + "\n UNION ALL ".join(
    f"SELECT station_id, '{c}' AS column_name, min({nn(c)}) AS mn, max({nn(c)}) AS mx FROM cur GROUP BY 1"
    for c in ZERO_VARIANCE_CANDIDATES) + ")\nSELECT station_id, column_name, CAST(mn AS DOUBLE) AS value FROM z " \
    "WHERE mn IS NOT NULL AND mn = mx"


def _selection_sql(k: int = 10) -> str:
    sels = []
    for c in SELECTION_FEATURES:
        x, y = nn(c), nn("label")
        both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
        sels.append(
            f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {both}) AS n, CASE WHEN stddev_samp({x}) FILTER "
            f"(WHERE {both}) > 0 AND stddev_samp({y}) FILTER (WHERE {both}) > 0 THEN covar_samp({x}, {y}) FILTER "
            f"(WHERE {both}) / (stddev_samp({x}) FILTER (WHERE {both}) * stddev_samp({y}) FILTER (WHERE {both})) "
            f"END AS r FROM spl WHERE split = 'train'")
    return (f"WITH {_LABELLED_SQL},\n s AS ({' UNION ALL '.join(sels)}),\n"
            " f AS (SELECT *, CASE WHEN 1 - r * r <> 0 THEN r * r / (1 - r * r) * (n - 2) END AS f_score FROM s),\n"
            " r AS (SELECT *, CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS rank "
            f"FROM f)\nSELECT rank, feature, n, r, f_score FROM r WHERE rank <= {k}")


TOP_FEATURE_SELECTION_SQL = _selection_sql()


def _standardize_sql() -> str:
    stats = ", ".join(f"avg({nn(c)}) AS m_{c}, coalesce(nullif(stddev_pop({nn(c)}), 0), 1) AS s_{c}"
                      for c in STANDARDIZE_FEATURES)
    zs = ", ".join(f"({nn('spl.' + c)} - m_{c}) / s_{c} AS z_{c}" for c in STANDARDIZE_FEATURES)
    return (f"WITH {_LABELLED_SQL},\n st AS (SELECT {stats} FROM spl WHERE split = 'train')\n"
            f"SELECT station_id, datetime, split, {zs} FROM spl, st")


STANDARDIZE_FEATURES_SQL = _standardize_sql()


CV_ESTIMATORS = {"random_forest": md.forest, "boosted_trees": md.boosted_trees}


def cross_validation_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold and mean R², RMSE and MAE of both tree models on expanding time-series folds."""
    from airshed.ml.evaluation import cross_validate
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    return cross_validate(spark, rows.where("split = 'train'"), features, CV_ESTIMATORS, k)


def hyperparameter_search(spark: SparkSession, root: str, model: str = "random_forest") -> DataFrame:
    """Seeded random search on the tail of the train rows; the lowest-RMSE setting is chosen."""
    from airshed.ml.evaluation import random_search
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    return random_search(spark, rows.where("split = 'train'"), features, model)


def model_forecasts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Three-day AQI forecasts of both tree models for every station.

    They are also published as run documents, in ``run_documents.parquet`` under ``output``.
    """
    from airshed.plans import forecasts as fcs
    from airshed.operators.forecast import recent_trend
    cleaned = store(clean_readings(load_current_readings(spark, root), as_of=as_of))
    rows = cut_lineage(ds.supervised_rows(cleaned))
    features = ds.feature_columns(rows)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    models = {"random_forest": md.fit(md.forest(), train, features),
              "boosted_trees": md.fit(md.boosted_trees(), train, features)}
    found = cut_lineage(fcs.forecasts(models, fcs.starting_rows(cleaned, features), recent_trend(cleaned), features,
                                      as_of=as_of))
    documents = fcs.forecast_documents(found, fcs.evaluations(spark, models, test))
    documents.write.mode("overwrite").parquet(f"{output or work_dir(spark, 'forecasts')}/run_documents.parquet")
    return found


def forecast_backtest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How the forest's three-day forecasts from every hold-out reading compare with what was measured."""
    from airshed.plans.forecasts import backtest
    cleaned = store(clean_readings(load_current_readings(spark, root), as_of=as_of))
    rows = cut_lineage(ds.supervised_rows(cleaned))
    features = ds.feature_columns(rows)
    model = md.fit(md.forest(), rows.where("split = 'train'"), features)
    return backtest(model, cleaned, rows.where("split = 'test'"), features)


def batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The pooled forest applied to every row of its training data, train and test alike."""
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    model = md.fit(md.forest(), rows.where("split = 'train'"), features)
    return md.score(model, rows, keep=("station_id", "datetime"))


def model_artifacts_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predictions of both tree models before saving, and after loading all that they need in a new session.

    The models are fitted on scaled features, so the loaded feature list and scaler have to be right as well.
    """
    from airshed.ml import artifacts
    rows = model_rows(spark, root)
    features = ds.feature_columns(rows)
    out = output or work_dir(spark, "model-artifacts")
    scaler = artifacts.fit_scaler(rows.where("split = 'train'"), features)
    scaled = scaler.transform(rows).drop("raw_features")
    train, test = scaled.where("split = 'train'"), scaled.where("split = 'test'")
    fitted = {"random_forest": md.fit(md.forest(), train, ["scaled_features"]),
              "boosted_trees": md.fit(md.boosted_trees(), train, ["scaled_features"])}
    before = {name: cut_lineage(md.score(m, test)) for name, m in fitted.items()}
    best = max(before, key=lambda name: regression_scores_first(before[name]))
    artifacts.save_models(spark, out, fitted, best, features, scaler)
    rows.where("split = 'test'").write.parquet(f"{out}/test_rows")
    score_saved_models(spark.newSession(), out)
    after = spark.read.parquet(f"{out}/predictions").withColumnRenamed("prediction", "prediction_after")
    saved = None
    for name, scored in before.items():
        one = scored.select(F.lit(name).alias("model"), "station_id", "datetime", F.col("prediction").alias("prediction_before"))
        saved = one if saved is None else saved.unionByName(one)
    return saved.join(after, ["model", "station_id", "datetime"]).select(
        "model", "station_id", "datetime", "prediction_before", "prediction_after")


def score_saved_models(spark: SparkSession, path: str) -> None:
    """Score the stored test rows with what was saved beside them, and store the predictions there too."""
    from airshed.ml import artifacts
    manifest = artifacts.load_manifest(spark, path)
    rows = spark.read.parquet(f"{path}/test_rows").select("station_id", "datetime", *manifest["features"])
    scaled = artifacts.load_scaler(path).transform(rows)
    for name in manifest["models"]:
        scored = md.score(artifacts.load_model(path, name), scaled, keep=("station_id", "datetime"))
        scored.withColumn("model", F.lit(name)).write.mode("append").parquet(f"{path}/predictions")


def regression_scores_first(scored: DataFrame) -> float:
    from airshed.ml.metrics import regression_scores
    r2 = regression_scores(scored).first()["r2"]
    return float("-inf") if r2 is None else r2


def multi_horizon_models(spark: SparkSession, root: str, days: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One pooled model per multi-day label, with hold-out scores per label and averaged."""
    from airshed.ml.evaluation import in_parallel
    from airshed.ml.metrics import regression_scores
    cleaned = store(clean_readings(load_current_readings(spark, root), as_of=as_of))
    rows = cut_lineage(ds.multi_horizon_rows(cleaned, days=days))
    labels = [lb.multi_step_label_name(c, d) for c in lb.MULTI_STEP_TARGETS for d in range(1, days + 1)]
    features = ds.feature_columns(rows)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")

    def task(name):
        def run():
            model = md.fit(md.boosted_trees(), train, features, label=name)
            s = regression_scores(md.score(model, test.withColumn("label", F.col(f"`{name}`")))).first()
            return (name, s["n"], s["rmse"], s["mae"], s["r2"])
        return run

    results = in_parallel(spark, [task(n) for n in labels])
    per_label = spark.createDataFrame(results, "label_name string, n_test bigint, rmse double, mae double, r2 double")
    avg = per_label.agg(F.lit("average").alias("label_name"), F.max("n_test").alias("n_test"),
                        F.sqrt(F.avg(F.col("rmse") * F.col("rmse"))).alias("rmse"), F.avg("mae").alias("mae"),
                        F.avg("r2").alias("r2"))
    return per_label.unionByName(avg)


def sequence_model(spark: SparkSession, root: str, min_windows: int = 20, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A pooled ridge model on scaled, flattened windows of past readings, scored on test windows."""
    from airshed.ml.sequences import fit_sequence_model
    cleaned = clean_readings(load_current_readings(spark, root), as_of=as_of)
    split = store(lb.labelled_split(cleaned))
    windows = store(lb.sequence_windows(split))
    return fit_sequence_model(spark, windows, split.where("split = 'train'"), min_windows)


def train_forecast_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, output: str | None = None,
                       tune: bool = True) -> DataFrame:
    """The whole training job; returns each station's three-day forecast from the best model."""
    from airshed.plans.train_forecast import train_and_forecast
    out = output or work_dir(spark, "train-run")
    return train_and_forecast(spark, load_current_readings(spark, root), out, as_of=as_of, tune=tune)
