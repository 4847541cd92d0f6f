"""Heuristic robot scoring for sessions and return prediction for users."""

from datetime import date, timedelta
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import seconds_between
from candlewick.operators.learning import fit_logistic, logistic
from candlewick.operators.ordered import with_row_numbers
from candlewick.sessions.summary import deduplicate_events, resolve_session_owners
from candlewick.sessions.users import filter_identified_sessions
from candlewick.sources.scratch import materialize

# Thresholds at which each feature alone gives a robot score of 0.5.
ROBOT_EVENTS = 1000
ROBOT_HOURS_OF_DAY = 18
ROBOT_GAP_VARIATION = 0.15
ROBOT_GAP_SECONDS = 0.5
# Timing features get full weight only once a session has this many gaps between events.
MIN_INFORMATIVE_GAPS = 10

RETURN_FEATURES = ("frequency", "recent_frequency", "absence")
RETURN_REG_PARAM = 0.01


def compute_robot_scores(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Return the session summary with timing features, ``robot_score`` and ``is_robot``.

    Four signals are each scored from 0 to 1: high event count, activity in most hours of the day,
    low variation in the gaps between events, and gaps too short to read a page. They are combined
    as the probability that at least one indicates a robot (noisy-OR). Scores above 0.5 are flagged.
    """
    timing_weight = (
        F.least((F.col("event_count") - 1) / MIN_INFORMATIVE_GAPS, F.lit(1.0)) ** 2
    )
    signal_scores = [
        _sigmoid_score(F.col("event_count"), ROBOT_EVENTS, steepness=3),
        _sigmoid_score(F.col("hours_of_day"), ROBOT_HOURS_OF_DAY, steepness=10),
        _sigmoid_score(F.col("gap_variation"), ROBOT_GAP_VARIATION, steepness=-4)
        * timing_weight,
        _sigmoid_score(F.col("mean_gap_seconds"), ROBOT_GAP_SECONDS, steepness=-3)
        * timing_weight,
    ]
    return (
        resolve_session_owners(channels)
        .join(compute_timing_features(events), "sessionid")
        .withColumn("robot_score", 1 - prod(1 - score for score in signal_scores))
        .withColumn("is_robot", F.col("robot_score") > 0.5)
    )


def predict_user_returns(
    sessions: DataFrame, cutoff: date, days: int = 30
) -> DataFrame:
    """Predict ``p_return``, the probability that a user seen before ``cutoff`` returns within ``days``.

    To avoid leakage, the model is trained with the cutoff moved back by ``days``, so it uses no
    data from ``cutoff`` onward. ``came_back`` is the observed outcome, included for evaluation.
    """
    user_activity = materialize(
        filter_identified_sessions(sessions)
        .groupBy("userid")
        .agg(
            _aggregate_user_activity(cutoff - timedelta(days), days).alias("earlier"),
            _aggregate_user_activity(cutoff, days).alias("now"),
        )
    )
    train_df, scoring_df = (
        user_activity.select("userid", f"{snapshot}.*").where("n_sessions > 0")
        for snapshot in ("earlier", "now")
    )
    p_return = fit_logistic(train_df, RETURN_FEATURES, "came_back", RETURN_REG_PARAM)
    return scoring_df.select(
        "userid", "n_sessions", "came_back", p_return.alias("p_return")
    )


def compute_timing_features(events: DataFrame) -> DataFrame:
    """Compute each session's start, end, event count, active hours of day and event gap statistics."""
    ts = F.col("ts")
    hour_bitmask = F.bit_or(F.expr("shiftleft(1, hour(ts))"))
    return (
        with_row_numbers(deduplicate_events(events), ["ts"])
        .max_before(ts, "previous")
        .rows()
        .withColumn("gap", seconds_between(F.col("previous"), ts))
        .groupBy("sessionid")
        .agg(
            F.min(ts).alias("session_start"),
            F.max(ts).alias("session_end"),
            F.count("*").alias("event_count"),
            F.zeroifnull(F.bit_count(hour_bitmask)).alias("hours_of_day"),
            F.avg("gap").alias("mean_gap_seconds"),
            (F.stddev_samp("gap") / F.avg("gap")).alias("gap_variation"),
            F.avg(F.log("gap")).alias("mean_log_gap"),
            F.stddev_samp(F.log("gap")).alias("log_gap_spread"),
        )
    )


def _sigmoid_score(value: Column, midpoint: float, steepness: float) -> Column:
    """Score ``value`` from 0 to 1, with 0.5 at ``midpoint``. Negative ``steepness`` inverts the score."""
    return F.zeroifnull(logistic(steepness * F.log(value / midpoint + 1e-9)))


def _aggregate_user_activity(cutoff: date, days: int) -> Column:
    """Aggregate a user's sessions into features as of ``cutoff`` and the ``came_back`` label."""
    age_days = F.datediff(F.lit(cutoff), F.col("session_start").cast("date"))
    n_sessions = F.count_if(age_days > 0)
    return F.struct(
        n_sessions.alias("n_sessions"),
        F.log(n_sessions).alias("frequency"),
        F.log1p(F.count_if(age_days.between(1, days))).alias("recent_frequency"),
        F.min(F.when(age_days > 0, age_days)).alias("absence"),
        F.bool_or(age_days.between(1 - days, 0)).cast("int").alias("came_back"),
    )
