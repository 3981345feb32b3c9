"""Learned estimates over the sales table: sale amounts, outlet sizes, monthly forecasts.

Training and scoring run as Spark ML pipelines (distributed feature building
and model fitting); only the per-series forecast fits a few numbers per
outlet type inside ``applyInPandas``, after the data has been reduced to one
row per type and month.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.functions.text import harmonize_fat_content

UNKNOWN = "unknown"


def _categorical_stages(columns: Sequence[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode text columns; unseen and null values get their own slot.

    One multi-column indexer counts the labels of all columns in one pass.
    """
    indexer = StringIndexer(inputCols=list(columns), outputCols=[f"{c}__idx" for c in columns],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in columns],
                            outputCols=[f"{c}__vec" for c in columns], handleInvalid="keep")
    return [indexer, encoder], [f"{c}__vec" for c in columns]


# Sale features: price drives the amount; the categories let the model shift
# and scale it per outlet type, tier, size and item category.
SALE_CATEGORIES = ["outlet_type", "outlet_location_type", "outlet_size", "item_type", "fat_content"]
SALE_NUMBERS = ["item_mrp", "item_visibility", "item_weight", "establishment_year"]


def sale_features(df: DataFrame) -> DataFrame:
    """Model inputs for sale rows: text categories (null as ``unknown``) and price interactions."""
    out = df.withColumn("fat_content", harmonize_fat_content("item_fat_content"))
    for c in SALE_CATEGORIES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(UNKNOWN)))
    for c in SALE_NUMBERS:
        out = out.withColumn(c, F.col(c).cast("double"))
    for t in ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"]:
        name = "mrp_x_" + t.lower().replace(" ", "_")
        out = out.withColumn(name, F.when(F.col("outlet_type") == t, F.col("item_mrp")).otherwise(0.0))
    return out


def sale_amount_pipeline(label: str = "sales") -> Pipeline:
    """Impute numbers, encode categories, fit a linear model of the sale amount.

    Fitting reads the training rows a few times in all: medians for the
    imputer, label counts for the indexers, and one pass of the solver.
    """
    imputed = [f"{c}__imp" for c in SALE_NUMBERS]
    imputer = Imputer(inputCols=SALE_NUMBERS, outputCols=imputed, strategy="median")
    cat_stages, cat_vectors = _categorical_stages(SALE_CATEGORIES)
    interactions = ["mrp_x_grocery_store", "mrp_x_supermarket_type1", "mrp_x_supermarket_type2",
                    "mrp_x_supermarket_type3"]
    assembler = VectorAssembler(inputCols=[*imputed, *interactions, *cat_vectors], outputCol="features",
                                handleInvalid="keep")
    # The normal-equation solver fits in one distributed pass (the feature
    # count is small), where iterative solvers pass over the data per step.
    model = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                             regParam=0.01, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[imputer, *cat_stages, assembler, model])


def fit_sale_amount(train: DataFrame, label: str = "sales") -> PipelineModel:
    rows = sale_features(train).withColumn(label, F.col(label).cast("double"))
    return sale_amount_pipeline(label).fit(rows)


def predict_sale_amount(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    scored = model.transform(sale_features(rows))
    return scored.select(*keep, F.col("prediction").cast("double").alias("predicted_sales"))


def sale_amount_errors(model: PipelineModel, train: DataFrame, judged: DataFrame, group: str = "outlet_type",
                       category: str = "item_type", label: str = "sales") -> DataFrame:
    """Mean absolute errors per group on unseen rows: of the model, and of always predicting the category's mean.

    Means come from the training rows; a category without any takes their overall mean.
    """
    amount = F.col(label).cast("double")
    sums = train.groupBy(F.col(category).alias("category")).agg(F.sum(amount).alias("total"), F.count(amount).alias("n"))
    overall = sums.agg(F.sum("total") / F.sum("n")).first()[0]
    means = sums.select("category", (F.col("total") / F.col("n")).alias("category_mean"))
    # The features fill in missing categories, so what rows are grouped by is kept aside.
    kept = judged.withColumns({"judged_group": F.col(group), "judged_category": F.col(category), "actual": amount})
    scored = predict_sale_amount(model, kept, ["judged_group", "judged_category", "actual"])
    guess = F.coalesce("category_mean", F.lit(overall))
    return (scored.join(means, F.col("judged_category").eqNullSafe(F.col("category")), "left").groupBy(F.col("judged_group").alias(group))
                  .agg(F.count(F.lit(1)).alias("judged_rows"), F.avg(F.abs(F.col("actual") - guess)).alias("baseline_mae"),
                       F.avg(F.abs(F.col("actual") - F.col("predicted_sales"))).alias("model_mae")))


# Outlet size features: type, tier and age, plus the outlet's sales volume.
SIZE_CATEGORIES = ["outlet_type", "outlet_location_type"]
SIZE_NUMBERS = ["age_years", "sale_rows", "avg_sale"]


def outlet_features(outlets: DataFrame, sales: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Outlets with their age and sales volume (sales reduced to one row per outlet first)."""
    volume = sales.groupBy("outlet_id").agg(F.count(F.lit(1)).cast("double").alias("sale_rows"),
                                            F.avg(F.col("sales").cast("double")).alias("avg_sale"))
    year = F.lit(as_of_year) if as_of_year else F.year(F.current_date())
    out = outlets.join(volume, "outlet_id", "left")
    return (out.withColumn("age_years", (year - F.col("establishment_year")).cast("double"))
               .fillna({"sale_rows": 0.0, "avg_sale": 0.0}))


def outlet_size_pipeline(label: str = "outlet_size") -> Pipeline:
    label_indexer = StringIndexer(inputCol=label, outputCol="label", handleInvalid="error")
    cat_stages, cat_vectors = _categorical_stages(SIZE_CATEGORIES)
    assembler = VectorAssembler(inputCols=[*SIZE_NUMBERS, *cat_vectors], outputCol="features",
                                handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=7)
    return Pipeline(stages=[label_indexer, *cat_stages, assembler, forest])


def fit_outlet_size(known: DataFrame) -> PipelineModel:
    return outlet_size_pipeline().fit(known)


def predict_outlet_size(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_size`` and its class ``confidence``."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_size", labels=labels)
    out = back.transform(scored)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return out.withColumn("confidence", confidence)


def fit_surveyed_size(known: DataFrame, categories: Sequence[str], year: str, label: str = "outlet_size") -> PipelineModel:
    """A forest that learns the size from categories and the founding year, as one pipeline from raw columns to ``predicted_size``.

    Deep trees catch sizes that depend on several attributes together. A
    missing category is one of its own, and a missing year counts as before all
    others. Categories not met in training are taken like missing ones.
    """
    filled = ", ".join([f"coalesce(`{c}`, '{UNKNOWN}') AS `{c}__text`" for c in categories] + [f"coalesce(double(`{year}`), 0) AS `{year}__number`"])
    label_indexer = StringIndexer(inputCol=label, outputCol="size_index", handleInvalid="skip").fit(known)
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}__text" for c in categories], outputCols=[f"{c}__idx" for c in categories], handleInvalid="keep"),
        VectorAssembler(inputCols=[*[f"{c}__idx" for c in categories], f"{year}__number"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="size_index", numTrees=60, maxDepth=9, maxBins=64,
                               featureSubsetStrategy="all", minInstancesPerNode=5, seed=7),
        IndexToString(inputCol="prediction", outputCol="predicted_size", labels=label_indexer.labels),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(known))


def _group_majority(known: DataFrame, keys: list[str], label: str) -> DataFrame:
    """The most common ``label`` per group of ``keys`` (ties to the smaller label)."""
    counts = known.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col(label).alias("label")))
    return counts.groupBy(*keys).agg(best["label"].alias("predicted_size"))


def _predict_majority(known: DataFrame, rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    overall = F.lit(_group_majority(known, [], label).first()[0]).cast("string")
    if not keys:
        return rows.withColumn("predicted_size", overall)
    out = rows.join(_group_majority(known, keys, label), keys, "left")
    return out.withColumn("predicted_size", F.coalesce("predicted_size", overall))


# Ways to predict outlet size, simplest first; the simplest wins ties.
SIZE_METHODS = ["overall_majority", "type_majority", "forest"]


def _predict_size(method: str, known: DataFrame, rows: DataFrame) -> DataFrame:
    if method == "forest":
        return predict_outlet_size(fit_outlet_size(known), rows).drop("features", "rawPrediction", "probability",
                                                                     "prediction", "confidence")
    keys = ["outlet_type"] if method == "type_majority" else []
    return _predict_majority(known, rows, keys, "outlet_size")


def size_accuracy(method: str, known: DataFrame, test: DataFrame) -> float:
    """Share of ``test`` outlets whose size the method, fitted on ``known``, predicts; 0 without any."""
    scored = _predict_size(method, known, test)
    return scored.select(F.avg((F.col("predicted_size") == F.col("outlet_size")).cast("double"))).first()[0] or 0.0


def choose_size_method(known: DataFrame, holdout: float = 0.25, seed: int = 11) -> tuple[str, float]:
    """The size predictor with the best accuracy on held-out known outlets, and that accuracy.

    Candidates are the overall majority size, the majority size per outlet
    type, and a random forest on type, tier, age and sales volume; a richer
    method must do strictly better to be chosen.
    """
    train, test = known.randomSplit([1 - holdout, holdout], seed=seed)
    best, best_acc = SIZE_METHODS[0], -1.0
    for method in SIZE_METHODS:
        acc = size_accuracy(method, train, test)
        if acc > best_acc:
            best, best_acc = method, acc
    return best, best_acc


def impute_outlet_size(features: DataFrame, unseen: float = 0.2, seed: int = 7) -> DataFrame:
    """Every outlet with a size: recorded, else predicted by the method that validated best.

    Adds ``predicted_size``, ``method`` and ``validation_accuracy``. That
    accuracy is measured on a share of outlets that took no part in the choice;
    the chosen method is then refitted on all outlets whose size is known.
    """
    known = features.filter(F.col("outlet_size").isNotNull())
    seen, test = known.randomSplit([1 - unseen, unseen], seed=seed)
    method, _ = choose_size_method(seen)
    accuracy = size_accuracy(method, seen, test)
    scored = _predict_size(method, known, features)
    return scored.withColumn("method", F.lit(method)).withColumn("validation_accuracy", F.lit(accuracy))


def _trend_and_season(t, moy, y, use_season: bool):
    """Least-squares linear trend and, optionally, a mean actual-over-trend factor per calendar month."""
    centre = t.mean()
    if len(y) >= 2:
        slope, intercept = np.polyfit(t - centre, y, 1)
    else:
        slope, intercept = 0.0, float(y.mean()) if len(y) else 0.0
    season = {}
    if use_season:
        trend = intercept + slope * (t - centre)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(trend != 0, y / trend, 1.0)
        season = {m: float(np.mean(ratio[moy == m])) for m in np.unique(moy)}

    def predict(t_new, moy_new):
        base = intercept + slope * (t_new - centre)
        return base * season.get(moy_new, 1.0), base
    return predict


def _fit_and_forecast(key: str, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["total"].astype(float).to_numpy()
        months = pd.to_datetime(pdf["month"])
        t = ((months.dt.year - months.dt.year.min()) * 12 + months.dt.month).to_numpy(dtype=float)
        moy = months.dt.month.to_numpy()
        # Choose trend alone or trend with calendar-month factors by forecasting
        # the last ``horizon`` months from the months before them. A calendar
        # month not seen before has no factor, so a short series ties: trend.
        cut = max(1, len(y) - horizon)
        errors = {}
        for name, season in (("trend", False), ("trend_seasonal", True)):
            fit = _trend_and_season(t[:cut], moy[:cut], y[:cut], season)
            errors[name] = sum(abs(fit(t[i], moy[i])[0] - y[i]) for i in range(cut, len(y)))
        method = min(errors, key=lambda k: (errors[k], k != "trend"))
        fit = _trend_and_season(t, moy, y, method == "trend_seasonal")
        last = months.max()
        rows = []
        for h in range(1, horizon + 1):
            month = (last + pd.DateOffset(months=h)).date()
            value, base = fit(t.max() + h, month.month)
            rows.append((pdf[key].iloc[0], month, float(value), float(base), method))
        return pd.DataFrame(rows, columns=[key, "month", "forecast_total", "trend_total", "method"])
    return run


def forecast_monthly(monthly: DataFrame, key: str, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months per ``key`` from (key, month, total) rows.

    Per series: a least-squares linear trend, times a calendar-month factor
    when that forecast the series' own last ``horizon`` months better
    (``method`` says which). Each series is one small group, fitted in
    ``applyInPandas`` after the data is reduced to one row per key and month.
    """
    schema = f"{key} string, month date, forecast_total double, trend_total double, method string"
    return monthly.groupBy(key).applyInPandas(_fit_and_forecast(key, horizon), schema)
