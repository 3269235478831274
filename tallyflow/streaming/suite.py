"""Concurrent execution of the word count, preference and balance applications."""

import threading
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain.preferences import DEFAULT_FORMAT, LineFormat
from tallyflow.streaming.application import Locations, catch_up, run_until
from tallyflow.streaming.balances import balance_keeper, published_balances
from tallyflow.streaming.intake import Intake
from tallyflow.streaming.preferences import (
    preference_counter,
    published_preference_counts,
)
from tallyflow.streaming.words import published_word_counts, word_counter

_RESULT_READERS = {
    "words": published_word_counts,
    "preferences": published_preference_counts,
    "balances": published_balances,
}
APPLICATION_NAMES = tuple(_RESULT_READERS)


class Suite:
    """Runs any subset of the applications, each with its own locations and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        places: Mapping[str, Locations],
        strict: bool = False,
        line_format: LineFormat = DEFAULT_FORMAT,
    ):
        builders = {
            "words": word_counter,
            "preferences": partial(preference_counter, line_format=line_format),
            "balances": balance_keeper,
        }
        self.applications = [
            builders[name](spark, at, strict) for name, at in places.items()
        ]

    def catch_up(self) -> None:
        """Process the pending input of all applications concurrently, then stop."""
        catch_up(self.applications)

    def run_until(
        self, stop_event: threading.Event, interval: str = "10 seconds"
    ) -> None:
        """Run all applications until `stop_event` is set or one of them fails."""
        run_until(stop_event, self.applications, interval)

    def statement(self) -> DataFrame:
        """Return the read, accepted and rejected counts and the result size per `application`."""
        summaries = (
            Intake(app.spark, app.at)
            .statement(_RESULT_READERS[app.name](app.spark, app.at))
            .select(F.lit(app.name).alias("application"), "*")
            for app in self.applications
        )
        return reduce(DataFrame.unionByName, summaries)
