"""Property-based tests that check invariants on logs generated by Hypothesis."""

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.domain import balances, preferences, transactions, words
from tallyflow.domain.preferences import COLORS
from tallyflow.operators import aggregates, records, upserts
from tallyflow.streaming.application import Application, write_batches
from tests.support import (
    feed,
    create_dataframe,
    create_locations,
    numbered,
    collect_sorted_rows,
    transaction,
)

fast_settings = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def text_lists(*fragments: str):
    text = st.lists(st.sampled_from(fragments), max_size=5).map("".join)
    return st.lists(text, min_size=30, max_size=80)


@fast_settings
@given(lines=text_lists(" ", " ", "a", "É", "\t", "\n", "🌱"))
def test_joined_tokens_match_normalized_line(spark, lines):
    tokens = collect_sorted_rows(
        words.tokenize(create_dataframe(spark, numbered(lines))), "seq", "pos", "word"
    )
    for seq, line in enumerate(lines):
        assert " ".join(
            word for token_seq, _, word in tokens if token_seq == seq
        ) == line.lower().rstrip(" ")


@fast_settings
@given(lines=text_lists("a", "A", ",", ",red", ",Green", ",blue", " "))
def test_every_user_with_a_choice_is_counted_once(spark, lines):
    split_lines = [line.lower().split(",") for line in lines]
    valid_choices = [
        tuple(fields[:2])
        for fields in split_lines
        if fields[1:] and fields[1] in COLORS
    ]
    user_counts = Counter(dict(valid_choices).values())
    choices_df = preferences.extract_choices(
        preferences.screen_lines(create_dataframe(spark, numbered(lines)))
    )
    assert dict(collect_sorted_rows(upserts.count_keys_by_value(choices_df))) == {
        c: user_counts[c] for _, c in valid_choices
    }


@fast_settings
@given(
    amounts=st.lists(st.decimals(-(10**20), 10**20, places=6), min_size=5),
    data=st.data(),
)
def test_balances_are_invariant_to_order_duplicates_and_partitioning(
    spark, amounts, data
):
    rows = numbered(transaction("Ann", str(amount)) for amount in amounts)
    input_df = create_dataframe(spark, data.draw(st.permutations(rows + rows[::2])))
    repartitioned_df = input_df.repartition(data.draw(st.integers(1, 5)))
    result_df = balances.account_balances(
        transactions.accepted_transactions(repartitioned_df, *balances.INPUT_COLUMNS)
    )
    assert collect_sorted_rows(result_df) == [
        ("Ann", len(amounts), sum(amounts, Decimal(0)), 0)
    ]


@settings(fast_settings, max_examples=3)
@given(lines=text_lists("a", "b", "C", " "), split_index=st.integers(0, 30))
def test_streaming_results_match_batch(spark, tmp_path_factory, lines, split_index):
    def count_words(df):
        value = F.col("record_value")
        return (
            df.transform(records.map_values, F.lower(value))
            .transform(records.flat_map_values, F.split(value, " "))
            .transform(records.filter_not, value == "")
            .transform(records.select_key, value)
            .transform(aggregates.count_by_key)
        )

    locations = create_locations(tmp_path_factory.mktemp("stream"))
    rows = numbered(lines)
    updates = locations.log(spark, "record_key STRING, n BIGINT")
    stages = {
        "counts": write_batches(count_words(locations.stream(spark)), updates.append)
    }
    feed(
        Application(spark, "composed", locations, stages),
        rows[:split_index],
        rows[split_index:],
    )
    assert collect_sorted_rows(
        updates.read_latest("record_key")
    ) == collect_sorted_rows(count_words(create_dataframe(spark, rows)))
