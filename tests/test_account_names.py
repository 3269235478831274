"""The names by which accounts are looked up. All records are made up, one broken on purpose."""

from tallyflow.domain import transactions
from tests.support import create_dataframe, numbered, collect_sorted_rows


def test_account_names_match_accepted_transactions(spark):
    json_fragments = [
        '"name":"Ann"',
        '"name":"first","name":"last"',
        '"name":"first","n\\u0061me":"escaped"',
        '"name":"B\\"o"',
        '"name" : "spaced"',
        '"name":7',
        '"name":"outer","of":{"name":"inner"}',
        '"name":"name"',
        '"kind":"name","name":":"',
    ]
    records_df = create_dataframe(
        spark,
        numbered(f'{{{fragment},"amount":1,"time":""}}' for fragment in json_fragments),
    )
    expected = collect_sorted_rows(
        transactions.accepted_transactions(records_df, "name"), "name"
    )
    assert collect_sorted_rows(transactions.account_names(records_df)) == expected


def test_simple_name_is_extracted_without_full_json_parse(spark):
    records_df = create_dataframe(spark, numbered(['{"name":"Ann","amount":']))
    assert collect_sorted_rows(transactions.account_names(records_df)) == [("Ann",)]
