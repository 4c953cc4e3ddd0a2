"""Random forest regression of forward returns with Spark ML, using a time-based split."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, greatest, least, lit

from marketframe.columns import KEY_COLUMNS

LABEL_LIMIT = 5.0
REPORT_SCHEMA = (
    "kind string, ticker string, date date, forecast double, actual double,"
    " feature string, importance double"
)


def split_by_time(
    df: DataFrame, test_fraction: float = 0.2, gap_days: int = 14
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, holding out the last `test_fraction` of the dates.

    Training ends more than `gap_days` before the test period, so forward labels do not leak into it.
    """
    dates = sorted(row.date for row in df.select("date").distinct().collect())
    if not dates:
        return df, df
    test_start = lit(dates[min(int(len(dates) * (1 - test_fraction)), len(dates) - 1)])
    date = col("date")
    return df.filter(date < date_sub(test_start, gap_days)), df.filter(
        date >= test_start
    )


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    label_limit: float | None = LABEL_LIMIT,
    n_trees: int = 40,
    max_depth: int = 5,
) -> PipelineModel:
    """Fit a random forest on all rows, clipping labels to +/- `label_limit` unless it is None."""
    if label_limit is not None:
        clipped_label = greatest(
            least(col(label_col), lit(label_limit)), lit(-label_limit)
        )
        df = df.withColumn(label_col, clipped_label)
    forest = RandomForestRegressor(
        labelCol=label_col,
        predictionCol="forecast",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=20,
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(df)


def forest_report(
    model: PipelineModel | None, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Return one `forecast` row per test row and one `importance` row per feature."""
    spark = test_df.sparkSession
    if model is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    assembler, forest = model.stages
    importances = zip(
        assembler.getInputCols(), forest.featureImportances.toArray().tolist()
    )
    importance_rows = [
        ("importance", None, None, None, None, *pair) for pair in importances
    ]
    forecasts_df = model.transform(test_df).select(
        lit("forecast").alias("kind"),
        *KEY_COLUMNS,
        "forecast",
        col(label_col).alias("actual")
    )
    importances_df = spark.createDataFrame(importance_rows, REPORT_SCHEMA)
    return importances_df.unionByName(forecasts_df, allowMissingColumns=True)
