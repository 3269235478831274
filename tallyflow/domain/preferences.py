"""Color preferences derived from a log of `user,color` lines.

A choice is a line with an allowed color. A user's current preference is their choice with the
highest `seq`. Invalid lines never clear a preference.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.instants import utc_date
from tallyflow.functions.text import split_fields
from tallyflow.operators.fold import Fold
from tallyflow.operators.ordered import KeyOrder
from tallyflow.operators.records import with_column_once
from tallyflow.operators.screening import filter_accepted, screen

# Default allowed colors. Jobs can override them.
COLORS = ("red", "green", "blue")
FATAL_REASONS = ("null_value", "missing_field")


@dataclass(frozen=True)
class LineFormat:
    """Delimiter and allowed colors (case-insensitive) for parsing preference lines."""

    delimiter: str = ","
    colors: Sequence[str] = COLORS


DEFAULT_FORMAT = LineFormat()


def parse_pairs(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return `seq`, `user_name` and unvalidated `color` for each line with at least two fields."""
    pairs = _with_fields(lines, delimiter).filter(_has_second_field())
    return pairs.select("seq", "user_name", "color")


def screen_lines(
    lines: DataFrame, line_format: LineFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add the lowercased, untrimmed `user_name` and `color`, and the quarantine `reason`."""
    return screen(
        _with_fields(lines, line_format.delimiter),
        null_value=F.col("record_value").isNull(),
        no_comma=F.array_size("fields") < 2,
        missing_field=~_has_second_field(),
        color_not_allowed=~F.col("color").isin(
            [color.lower() for color in line_format.colors]
        ),
    ).drop("fields")


def extract_choices(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid lines to an upsert log with the user as key and the color as value."""
    user = F.col("user_name").alias("record_key")
    color = F.col("color").alias("record_value")
    return filter_accepted(validated).select("seq", user, color, *extra_cols)


def current_preferences(choices: DataFrame) -> DataFrame:
    """Return the latest `color` and `seq` and the number of `choices` for each `user_name`."""
    return choices.groupBy(F.col("record_key").alias("user_name")).agg(
        F.max_by("record_value", "seq").alias("color"),
        F.max("seq").alias("seq"),
        F.count("*").alias("choices"),
    )


def streak_fold() -> Fold:
    """Build a fold tracking a user's current same-color `streak`, `longest` and total `streaks`."""

    def update_state(state: Column, choice: Column) -> Column:
        is_same_color = state["color"].eqNullSafe(choice["record_value"])
        streak = F.when(is_same_color, state["streak"] + 1).otherwise(1)
        return F.struct(
            choice["record_value"].alias("color"),
            streak.alias("streak"),
            F.greatest(state["longest"], streak).alias("longest"),
            (state["streaks"] + (~is_same_color).cast("long")).alias("streaks"),
        )

    counters = (
        F.lit(0).cast("long").alias(name) for name in ("streak", "longest", "streaks")
    )
    initial_state = F.struct(F.lit(None).cast("string").alias("color"), *counters)
    return Fold(("record_value",), initial_state, update_state)


def daily_counts(choices: DataFrame, colors: Sequence[str] = COLORS) -> DataFrame:
    """Count users (`n`) per `color` at the end of each `log_day` with at least one choice.

    Choices are first reduced to one per user and day, so each window partition has at most one
    row per day.
    """
    day = utc_date(F.unix_millis("record_ts")).alias("log_day")
    user_window = Window.partitionBy("record_key").orderBy("log_day")
    daily_preferences = (
        choices.groupBy("record_key", day)
        .agg(F.max(F.struct("seq", "record_value")).alias("last"))
        .withColumn("now", F.max("last").over(user_window)["record_value"])
        .withColumn("before", F.lag("now").over(user_window))
    )
    deltas = [
        F.struct(
            F.lit(color).alias("color"),
            (
                F.count_if(F.col("now") == color) - F.count_if(F.col("before") == color)
            ).alias("n"),
        )
        for color in colors
    ]
    return (
        daily_preferences.groupBy("log_day")
        .agg(F.array(*deltas).alias("gains"))
        .select("log_day", F.inline("gains"))
        .withColumn(
            "n", F.sum("n").over(Window.partitionBy("color").orderBy("log_day"))
        )
    )


def transition_counts(choices: DataFrame) -> DataFrame:
    """Compute the transition count `n`, distinct users `n_users` and `share` per color pair.

    A transition is two consecutive choices by a user, even of the same color. Shares sum to 1 for
    each `from_color`.
    """
    per_user = (
        _with_previous_color(choices)
        .dropna()
        .groupBy("record_key", "from_color", "to_color")
        .count()
    )
    pairs = per_user.groupBy("from_color", "to_color").agg(
        F.sum("count").alias("n"), F.count("*").alias("n_users")
    )
    return pairs.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("from_color"))
    )


def forecast_shares(
    choices: DataFrame, steps: int = 20, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Forecast each color's `share` of users per `step` with a Markov chain.

    Transition probabilities are estimated from `choices`. Step 0 is the current distribution.
    """
    from_color = F.col("from_color")
    to_color = F.col("to_color")

    def count_transitions(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def estimate_probability(source: str, color: str) -> Column:
        pair_count = count_transitions((from_color == source) & (to_color == color))
        fallback = F.lit(float(source == color))
        return F.coalesce(
            F.try_divide(pair_count, count_transitions(from_color == source)), fallback
        )

    def apply_transitions(shares: Column, _: Column) -> Column:
        def compute_next_share(probabilities: Column) -> Column:
            weighted_shares = F.zip_with(
                shares, probabilities, lambda share, prob: share * prob
            )
            return F.aggregate(weighted_shares, F.lit(0.0), lambda acc, x: acc + x)

        return F.transform("rates_into", compute_next_share)

    n_users = count_transitions(from_color.isNull())
    color_counts = [
        count_transitions(to_color == color) - count_transitions(from_color == color)
        for color in colors
    ]
    transition_matrix = [
        F.array(*(estimate_probability(source, color) for source in colors))
        for color in colors
    ]
    markov_chain = (
        _with_previous_color(choices)
        .groupBy(from_color, to_color)
        .count()
        .agg(
            n_users.alias("users"),
            F.array(*(F.try_divide(count, n_users) for count in color_counts)).alias(
                "shares"
            ),
            F.array(*transition_matrix).alias("rates_into"),
        )
    )
    shares = F.aggregate(
        F.array_repeat(F.lit(0), F.col("step")), "shares", apply_transitions
    )
    return (
        markov_chain.filter(F.col("users") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .select(
            "step",
            F.inline(F.arrays_zip(F.lit(list(colors)), shares)).alias("color", "share"),
        )
    )


def _with_previous_color(choices: DataFrame) -> DataFrame:
    """Pair each choice with the user's previous color, which is null for their first choice."""
    transitions = KeyOrder(choices, "record_key", "seq").previous(
        from_color=F.col("record_value")
    )
    return transitions.select(
        "record_key", "from_color", F.col("record_value").alias("to_color")
    )


def _with_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    parsed = with_column_once(
        lines, "fields", split_fields(F.col("record_value"), delimiter)
    )
    return parsed.withColumns(
        {"user_name": F.get("fields", 0), "color": F.get("fields", 1)}
    )


def _has_second_field() -> Column:
    """Check for a second field, ignoring trailing empty ones: 'a,' has one, 'a,,b' has three."""
    return (F.col("color") != "") | (F.array_join("fields", "") != F.col("user_name"))
