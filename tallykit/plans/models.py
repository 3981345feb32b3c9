"""Model jobs: predict sale amounts, impute outlet sizes, forecast monthly sales."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import models
from tallykit.session import materialize, new_run_dir
from tallykit.sources.tables import outlets, read_table, sales

# Sale rows from this daily load on are held out and scored; earlier rows train.
HOLDOUT_FROM_LOAD = 600


def sales_amount_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       holdout_from: int = HOLDOUT_FROM_LOAD) -> DataFrame:
    """Train on earlier loads, save the model, load it back and score the later loads.

    Returns (record_id, ingested_at, predicted_sales) for every held-out row.
    """
    output_dir = output_dir or new_run_dir(spark, "sales_amount_model")
    df = sales(spark, data_dir)
    train = df.filter((F.col("load_batch") < holdout_from) & F.col("sales").isNotNull())
    model = models.fit_sale_amount(train)
    path = f"{output_dir}/model"
    model.write().save(path)
    scorer = PipelineModel.load(path)
    held_out = df.filter(F.col("load_batch") >= holdout_from)
    return models.predict_sale_amount(scorer, held_out, ["record_id", "ingested_at"])


def sales_model_report(spark: SparkSession, data_dir: str, holdout_from: int = HOLDOUT_FROM_LOAD) -> DataFrame:
    """How far the sale-amount model errs on later loads, per outlet type and against category means; saved as a table."""
    df = sales(spark, data_dir).filter(F.col("sales").isNotNull())
    train, judged = df.filter(F.col("load_batch") < holdout_from), df.filter(F.col("load_batch") >= holdout_from)
    return materialize(models.sale_amount_errors(models.fit_sale_amount(train), train, judged), "sales_model_report")


def outlet_size_imputation(spark: SparkSession, data_dir: str, as_of_year: int = 2025) -> DataFrame:
    """Fill unknown outlet sizes with the predictor that does best on held-out known outlets.

    Candidates: the overall majority size, the majority per outlet type, and
    a random forest on type, tier, age and sales volume. One row per outlet:
    its recorded size, the size used (recorded, else predicted), whether it
    was imputed, the method and its held-out accuracy.
    """
    # One row per outlet; written once so that the candidate fits do not
    # scan the sales table again each.
    feats = materialize(models.outlet_features(outlets(spark, data_dir), sales(spark, data_dir), as_of_year),
                        "outlet_features")
    scored = models.impute_outlet_size(feats)
    imputed = F.col("outlet_size").isNull()
    return scored.select(
        "outlet_id", "outlet_type", "outlet_location_type", "establishment_year",
        F.col("outlet_size").alias("recorded_size"),
        F.coalesce(F.col("outlet_size"), F.col("predicted_size")).alias("outlet_size"),
        imputed.alias("imputed"), "method",
        F.col("validation_accuracy").cast("double").alias("validation_accuracy"),
    ).orderBy("outlet_id")


def surveyed_outlet_size_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               surveyed_before: str = "2024-07-01") -> DataFrame:
    """Learn outlet sizes from earlier surveys, save the model, and predict those surveyed later or never measured."""
    path = f"{output_dir or new_run_dir(spark, 'surveyed_outlet_size_model')}/model"
    survey = read_table(spark, data_dir, "outlet_survey")
    measured = (F.col("surveyed_on") < F.lit(surveyed_before).cast("date")) & F.col("outlet_size").isNotNull()
    models.fit_surveyed_size(survey.filter(measured), ["outlet_type", "outlet_location_type"], "establishment_year").write().save(path)
    others = survey.filter(~measured).drop("outlet_size")
    return PipelineModel.load(path).transform(others).select("survey_id", "predicted_size")


def monthly_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of total sales per outlet type."""
    df = sales(spark, data_dir).filter(F.col("sold_at").isNotNull() & F.col("outlet_type").isNotNull())
    monthly = (df.groupBy("outlet_type", F.trunc(F.col("sold_at").cast("date"), "month").alias("month"))
                 .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("total")))
    return models.forecast_monthly(monthly, "outlet_type", horizon).orderBy("outlet_type", "month")
