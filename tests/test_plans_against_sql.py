"""Compare every plan that has an exact result with its reference SQL query run in DuckDB."""

import pytest

from tallyflow.plans import (
    accounts,
    accounts_sql,
    balances,
    balances_sql,
    logs,
    logs_sql,
    preferences,
    preferences_sql,
    records,
    records_sql,
    transactions,
    transactions_sql,
    upserts,
    upserts_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    words.word_count: words_sql.WORD_COUNTS,
    words.tokenize_lines: words_sql.WORDS_OF_LINES,
    words.word_pair_counts: words_sql.WORD_PAIR_COUNTS,
    words.trending_words: words_sql.TRENDING_WORDS,
    words.wire_records: words_sql.DECODED_COUNT_RECORDS,
    words.merge_word_counts: words_sql.MERGED_WORD_COUNTS,
    words.word_count_stream: words_sql.PUBLISHED_WORD_COUNTS,
    words.update_stream: words_sql.WEEKLY_WORD_UPDATES,
    words.top_words_stream: words_sql.TOP_WORDS,
    preferences.parse_pairs: preferences_sql.PARSED_PAIRS,
    preferences.preference_counts: preferences_sql.PREFERENCE_COUNTS,
    preferences.current_preferences: preferences_sql.CURRENT_PREFERENCES,
    preferences.retraction_changelog: preferences_sql.PREFERENCE_CHANGELOG,
    preferences.daily_preference_counts: preferences_sql.DAILY_PREFERENCE_COUNTS,
    preferences.preference_transitions: preferences_sql.PREFERENCE_TRANSITIONS,
    preferences.preference_counts_stream: preferences_sql.PUBLISHED_PREFERENCE_COUNTS,
    preferences.staged_stream: preferences_sql.ALL_CHOICES,
    preferences.retraction_changelog_stream: preferences_sql.PREFERENCE_CHANGELOG,
    preferences.choice_streaks_stream: preferences_sql.CHOICE_STREAKS,
    preferences.compacted_choices_stream: preferences_sql.COMPACTED_CHOICES,
    transactions.parse_transactions: transactions_sql.TYPED_TRANSACTIONS,
    transactions.extract_json_text: transactions_sql.EXTRACTED_TEXTS,
    transactions.extract_json_amount: transactions_sql.EXTRACTED_AMOUNTS,
    transactions.normalize_instants: transactions_sql.NORMALIZED_TIMES,
    transactions.round_amounts: transactions_sql.ROUNDED_AMOUNTS,
    transactions.encode_transactions: transactions_sql.ENCODED_ATTEMPTS,
    transactions.dedupe_retries: transactions_sql.FIRST_ATTEMPTS,
    transactions.publish_transactions: transactions_sql.PUBLISHED_PAYMENTS,
    balances.account_balances: balances_sql.ACCOUNT_BALANCES,
    balances.running_changelog: balances_sql.BALANCE_CHANGELOG,
    balances.fold_by_key: balances_sql.FLOATING_POINT_BALANCES,
    balances.reconcile_balances: balances_sql.FLOATING_POINT_DRIFT,
    balances.audit_balance_log: balances_sql.CHANGELOG_FINDINGS,
    balances.merge_balances: balances_sql.MERGED_BALANCES,
    balances.account_balances_stream: balances_sql.PUBLISHED_BALANCES,
    balances.state_snapshot: balances_sql.ACCOUNT_BALANCES,
    balances.exactly_once_output: balances_sql.BALANCE_CHANGELOG,
    balances.restore_balances_stream: balances_sql.RESTORED_BALANCES,
    balances.payments_to_balances_stream: balances_sql.BALANCES_FROM_PAYMENTS,
    accounts.top_accounts: accounts_sql.TOP_ACCOUNTS,
    accounts.daily_statements: accounts_sql.DAILY_STATEMENTS,
    accounts.late_transactions: accounts_sql.LATE_TRANSACTIONS,
    accounts.unusual_amounts: accounts_sql.UNUSUAL_AMOUNTS,
    accounts.audit_record_keys: accounts_sql.KEY_AUDIT,
    accounts.transactions_with_preference: accounts_sql.TRANSACTIONS_WITH_PREFERENCE,
    accounts.hourly_totals_stream: accounts_sql.HOURLY_TOTALS,
    accounts.account_sessions_stream: accounts_sql.ACCOUNT_SESSIONS,
    accounts.overdraft_alerts_stream: accounts_sql.OVERDRAFT_ALERTS,
    accounts.balances_by_color_stream: accounts_sql.BALANCES_BY_COLOR,
    upserts.latest_by_key: upserts_sql.LATEST_VALUES,
    upserts.regroup_count: upserts_sql.GROUP_SIZES,
    upserts.compact_log: upserts_sql.COMPACTED_LOG,
    upserts.table_history: upserts_sql.VALUE_HISTORY,
    upserts.table_diff: upserts_sql.NET_CHANGES,
    upserts.latest_by_key_stream: upserts_sql.LATEST_VALUES,
    upserts.regroup_count_stream: upserts_sql.GROUP_SIZES,
    records.filter_records: records_sql.LINES_WITH_COMMA,
    records.filter_not: records_sql.NAMED_RECORDS,
    records.filter_allowed: records_sql.ALLOWED_UPDATES,
    records.map_values: records_sql.LOWER_CASED_LINES,
    records.flat_map_values: records_sql.WORD_RECORDS,
    records.select_key: records_sql.LINES_BY_USER,
    records.count_by_key: records_sql.RECORDS_PER_KEY,
    records.totals_by_key: records_sql.ACCOUNT_TOTALS,
    records.latest_time_by_key: records_sql.ACCOUNT_TIMES,
    records.record_sink: records_sql.CHOICE_RECORDS,
    logs.bad_records: logs_sql.BAD_RECORDS,
    logs.strict_validation: logs_sql.STRICT_REPORT,
    logs.log_health: logs_sql.HOURLY_HEALTH,
    logs.hot_keys: logs_sql.HOT_KEYS,
    logs.record_source: logs_sql.ARCHIVED_RECORDS,
    logs.dedupe_retries_stream: logs_sql.FIRST_DELIVERIES,
    logs.all_applications_stream: logs_sql.APPLICATION_STATEMENTS,
}


@pytest.mark.parametrize("plan", EXPECTED_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_sql(spark, sample_dir, plan):
    assert_matches_sql(plan(spark, sample_dir), EXPECTED_SQL[plan], sample_dir)
