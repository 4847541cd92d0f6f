"""Supervised robot detection, trained on manually reviewed sessions."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.learning import fit_logistic
from candlewick.sessions.scoring import compute_timing_features
from candlewick.sources.scratch import materialize

# About one in this many labeled sessions is held out from training for evaluation.
HOLDOUT_MODULUS = 5
REG_PARAM = 0.0005

# Robots can be faster or slower than humans, so pace is a linear spline with knots at these gaps.
_SPLINE_KNOTS_SECONDS = (1, 5, 15, 60, 300)


def get_majority_labels(reviews: DataFrame) -> DataFrame:
    """Return ``sessionid, judged_robot`` by majority vote, excluding unsure reviews and ties."""
    verdict = F.lower(F.trim("verdict"))
    net_votes = F.sum(F.when(verdict == "robot", 1).when(verdict == "human", -1))
    return (
        reviews.groupBy("sessionid")
        .agg(net_votes.alias("votes"))
        .where("votes != 0")
        .select("sessionid", (F.col("votes") > 0).alias("judged_robot"))
    )


def predict_robot_scores(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict ``p_robot`` and ``is_robot`` per session using logistic regression on timing features.

    ``judged_robot`` is the majority label, if any. Sessions flagged ``is_held_out`` are excluded
    from training.
    """
    features = _build_feature_columns()
    sessions = materialize(
        compute_timing_features(events)
        .join(get_majority_labels(reviews), "sessionid", "left")
        .withColumns(features)
        .withColumn(
            "is_held_out", F.pmod(F.xxhash64("sessionid"), F.lit(HOLDOUT_MODULUS)) == 0
        )
    )
    train_sessions = sessions.where("judged_robot IS NOT NULL AND NOT is_held_out")
    train_df = train_sessions.withColumn("label", F.col("judged_robot").cast("int"))
    scored_df = sessions.withColumn(
        "p_robot", fit_logistic(train_df, [*features], "label", REG_PARAM)
    )
    return scored_df.withColumn("is_robot", F.col("p_robot") > 0.5).select(
        "sessionid", "event_count", "p_robot", "is_robot", "judged_robot", "is_held_out"
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build volume, pace and regularity features, weighting the last two by capped log event count."""
    log_event_count = F.log("event_count")
    mean_log_gap = F.col("mean_log_gap")
    timing_weight = F.least(log_event_count, F.lit(log(30)))
    timing_features = {
        "pace": mean_log_gap,
        "irregularity": F.log(F.col("log_gap_spread") + 0.02),
        "relative_spread": F.log(F.col("gap_variation") + 0.02),
        **{
            f"slower_than_{knot}": F.greatest(mean_log_gap - log(knot), F.lit(0.0))
            for knot in _SPLINE_KNOTS_SECONDS
        },
    }
    weighted = {
        name: timing_weight * F.zeroifnull(value)
        for name, value in timing_features.items()
    }
    return {
        "volume": log_event_count,
        "evidence": timing_weight,
        "reach": F.log1p("hours_of_day"),
        **weighted,
    }
