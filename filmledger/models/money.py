"""Financial models: revenue prediction, break-even classification and budget imputation.

All three are regularised linear models. Amounts are modelled on a log scale, so doubling the budget
has the same effect for a small film as for a large one.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from filmledger.models import features
from filmledger.models.holdout import EvaluationResult, evaluate, with_holdout_flag
from filmledger.operators.regression import least_squares_aggregates
from filmledger.sources.scratch import Workspace

_RIDGE_REG_PARAM = 0.01


def predict_revenue(films: DataFrame) -> EvaluationResult:
    """Predict revenue from pre-release features for each film with a budget.

    The metric is the RMSE of log revenue; the baseline is a regression on log budget alone.
    """
    budgeted = films.filter(col("budget_musd") > 0)
    examples = _build_examples(
        budgeted, features.pre_release_features(), log("revenue_musd")
    )
    examples = examples.withColumn("log_budget", log("budget_musd"))
    ols = least_squares_aggregates("log_budget", "label")
    slope, intercept = (
        _filter_training_set(examples).agg(ols["slope"], ols["intercept"]).first()
    )
    predicted_revenue = exp("prediction").alias("predicted_revenue_musd")
    return evaluate(
        _with_regression_prediction(examples, fallback=col("log_budget")),
        ["id", "held_out", "budget_musd", "revenue_musd", predicted_revenue],
        "error of log revenue",
        model=sqrt(_mean_squared_error(col("prediction"))),
        baseline=sqrt(_mean_squared_error(col("log_budget") * slope + intercept)),
    )


def predict_break_even(films: DataFrame) -> EvaluationResult:
    """Predict the probability of breaking even for each film with a budget.

    The metric is the Brier score; the baseline predicts the training base rate for every film.
    """
    budgeted = films.filter(col("budget_musd") > 0)
    broke_even = col("revenue_musd") >= col("budget_musd")
    examples = _build_examples(
        budgeted, features.pre_release_features(), broke_even.cast("double")
    )
    (prior,) = (
        _filter_training_set(examples).agg(coalesce(avg("label"), lit(0.5))).first()
    )
    if _filter_training_set(examples).isEmpty() or prior in (0, 1):
        scored = examples.withColumn("probability", lit(prior))
    else:
        lr = LogisticRegression(
            regParam=_RIDGE_REG_PARAM, tol=1e-4, probabilityCol="chances"
        )
        scored = lr.fit(_filter_training_set(examples)).transform(examples)
        scored = scored.withColumn("probability", vector_to_array("chances")[1])
    return evaluate(
        scored,
        ["id", "held_out", broke_even.alias("broke_even"), "probability"],
        "squared error of the chance to break even",
        model=_mean_squared_error(col("probability")),
        baseline=_mean_squared_error(lit(prior)),
    )


def impute_budgets(films: DataFrame) -> EvaluationResult:
    """Estimate each film's budget from its other columns and impute the missing budgets.

    The metric is the RMSE of log budget; the baseline predicts the geometric mean budget.
    """
    examples = _build_examples(films, features.budget_features(), log("budget_musd"))
    (mean_log_budget,) = _filter_training_set(examples).agg(avg("label")).first()
    is_imputed = col("label").isNull()
    estimate = exp("prediction")
    filled_budget = when(is_imputed, estimate).otherwise(col("budget_musd"))
    return evaluate(
        _with_regression_prediction(examples, fallback=lit(0.0)),
        [
            "id",
            "held_out",
            is_imputed.alias("imputed"),
            estimate.alias("estimate_musd"),
            filled_budget.alias("filled_budget_musd"),
        ],
        "error of log budget",
        model=sqrt(_mean_squared_error(col("prediction"))),
        baseline=sqrt(_mean_squared_error(lit(mean_log_budget))),
    )


def _build_examples(
    films: DataFrame, numeric_features: list[Column], label: Column
) -> DataFrame:
    """Build each film's ``features`` and ``label`` (null if unknown), materialized for reuse."""
    output_cols = ["id", "held_out", "budget_musd", "revenue_musd", "label"]
    inputs = {
        "label": label,
        "numbers": array(*numeric_features),
        "tags": features.tags(),
    }
    vector = array_to_vector("numbers").alias("features")
    with Workspace(films.sparkSession) as workspace:
        base_df = workspace.store(
            with_holdout_flag(films)
            .withColumns(inputs)
            .select(*output_cols, "numbers", "tags")
        )
        scored = _with_regression_prediction(
            base_df.select("*", vector), fallback=lit(0.0)
        )
        residual = when(~col("held_out"), col("label") - col("prediction"))
        encoded = features.with_tag_effects(scored, residual)
        return workspace.keep(encoded.select(*output_cols, vector))


def _filter_training_set(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out") & col("label").isNotNull())


def _with_regression_prediction(examples: DataFrame, fallback: Column) -> DataFrame:
    """Add a ``prediction`` clipped to the training label range, or ``fallback`` without labels."""
    training = _filter_training_set(examples)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return examples.withColumn(
            "prediction", fallback if min_label is None else lit(min_label)
        )
    model = LinearRegression(regParam=_RIDGE_REG_PARAM, solver="normal").fit(training)
    clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(examples).withColumn("prediction", clipped)


def _mean_squared_error(prediction: Column) -> Column:
    return avg((prediction - col("label")) ** 2)
