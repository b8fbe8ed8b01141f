"""Train/holdout splitting and model evaluation on the holdout set."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

log = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for all films, with the model and baseline scores on the holdout set.

    The scores are None if no held-out film has a label.
    """

    predictions: DataFrame
    model_score: float | None
    baseline_score: float | None


def with_holdout_flag(films: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag derived from the id, so the split is stable as the table grows."""
    return films.withColumn("held_out", col("id") % _HOLDOUT_MODULUS == 0)


def evaluate(
    scored: DataFrame,
    output_cols: list[Column | str],
    metric: str,
    model: Column,
    baseline: Column,
) -> EvaluationResult:
    """Compute the model and baseline scores on the holdout set and log them as ``metric``."""
    model_score, baseline_score = scored.filter("held_out").agg(model, baseline).first()
    log.info("held-out %s: model %s, baseline %s", metric, model_score, baseline_score)
    return EvaluationResult(scored.select(*output_cols), model_score, baseline_score)
