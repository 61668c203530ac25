"""Test that every query expressible in SQL returns exactly the same rows as its reference SQL."""

import pytest

from shoppulse.plans import (
    ads,
    forecast,
    ingest,
    items,
    logins,
    marketing,
    orders,
    overview,
    pages,
    payments,
    traffic,
)
from tests.support import assert_matches_sql

BATCH_QUERIES = {
    items.item_view_counts: items.ITEM_VIEW_COUNTS_SQL,
    items.hot_items: items.HOT_ITEMS_SQL,
    items.ranking_report: items.RANKING_REPORT_SQL,
    items.top_n_changelog: items.TOP_N_CHANGELOG_SQL,
    items.hot_items_by_category: items.HOT_ITEMS_BY_CATEGORY_SQL,
    items.hot_items_by_viewers: items.HOT_ITEMS_BY_VIEWERS_SQL,
    items.rising_items: items.RISING_ITEMS_SQL,
    items.hot_item_streaks: items.HOT_ITEM_STREAKS_SQL,
    items.view_to_buy_conversion: items.VIEW_TO_BUY_CONVERSION_SQL,
    pages.filter_get_requests: pages.GET_REQUESTS_SQL,
    pages.drop_static_assets: pages.NON_STATIC_REQUESTS_SQL,
    pages.url_view_counts: pages.URL_VIEW_COUNTS_SQL,
    pages.hot_pages: pages.HOT_PAGES_SQL,
    pages.hot_pages_backfill: pages.HOT_PAGES_BY_DAY_SQL,
    pages.hot_pages_revisions: pages.HOT_PAGES_REVISIONS_SQL,
    traffic.filter_page_views: traffic.PAGE_VIEWS_SQL,
    traffic.hourly_page_views: traffic.HOURLY_PAGE_VIEWS_SQL,
    traffic.hourly_page_views_salted: traffic.HOURLY_PAGE_VIEWS_SQL,
    traffic.hourly_unique_visitors: traffic.HOURLY_UNIQUE_VISITORS_SQL,
    traffic.hourly_unique_visitors_bitmap: traffic.HOURLY_OCCUPIED_SLOTS_SQL,
    traffic.bitmap_size_accuracy: traffic.BITMAP_SIZE_ACCURACY_SQL,
    traffic.hourly_traffic_upsert: traffic.HOURLY_TRAFFIC_SQL,
    traffic.daily_new_and_returning_visitors: traffic.NEW_AND_RETURNING_VISITORS_SQL,
    marketing.drop_uninstalls: marketing.NON_UNINSTALLS_SQL,
    marketing.channel_behavior_counts: marketing.CHANNEL_BEHAVIOR_COUNTS_SQL,
    marketing.marketing_total_counts: marketing.MARKETING_TOTAL_COUNTS_SQL,
    marketing.marketing_rollup: marketing.MARKETING_ROLLUP_SQL,
    marketing.channel_install_funnel: marketing.INSTALL_FUNNEL_SQL,
    ads.cap_ad_clicks: ads.CAPPED_CLICKS_SQL,
    ads.ad_clicks_by_province: ads.AD_CLICKS_BY_PROVINCE_SQL,
    ads.top_ads_by_province: ads.TOP_ADS_BY_PROVINCE_SQL,
    ads.ad_fraud_impact: ads.AD_FRAUD_IMPACT_SQL,
    ads.blacklist_merge: ads.BLACKLIST_SQL,
    logins.login_fail_pairs: logins.LOGIN_FAIL_PAIRS_SQL,
    logins.login_fail_sequences: logins.LOGIN_FAIL_SEQUENCES_SQL,
    logins.login_fail_then_fail: logins.LOGIN_FAIL_THEN_FAIL_SQL,
    logins.login_success_after_failures: logins.LOGIN_TAKEOVERS_SQL,
    orders.orders_paid_in_time: orders.ORDERS_PAID_IN_TIME_SQL,
    orders.orders_timed_out: orders.ORDERS_TIMED_OUT_SQL,
    orders.order_timeout_rates: orders.ORDER_TIMEOUT_RATES_SQL,
    orders.open_orders_backlog: orders.OPEN_ORDERS_BACKLOG_SQL,
    orders.payments_without_order: orders.PAYMENTS_WITHOUT_ORDER_SQL,
    payments.filter_payments: payments.PAYMENTS_SQL,
    payments.pay_receipt_interval_join: payments.PAY_RECEIPT_PAIRS_SQL,
    payments.reconcile_payments: payments.RECONCILED_PAYMENTS_SQL,
    payments.reconcile_payments_all_pairs: payments.CANDIDATE_PAIRS_SQL,
    payments.unmatched_payments: payments.UNMATCHED_PAYMENTS_SQL,
    payments.unmatched_receipts: payments.UNMATCHED_RECEIPTS_SQL,
    payments.pay_channel_summary: payments.PAY_CHANNEL_SUMMARY_SQL,
    payments.repeated_transactions: payments.REPEATED_TRANSACTIONS_SQL,
    ingest.validate_log_files: ingest.FILE_VALIDATION_SQL,
    ingest.ingest_user_behavior: ingest.TYPED_BEHAVIOR_SQL,
    ingest.ingest_access_log: ingest.TYPED_ACCESS_LOG_SQL,
    ingest.ingest_ad_clicks: ingest.TYPED_AD_CLICKS_SQL,
    ingest.ingest_logins: ingest.TYPED_LOGINS_SQL,
    ingest.ingest_order_events: ingest.TYPED_ORDER_EVENTS_SQL,
    ingest.ingest_receipts: ingest.TYPED_RECEIPTS_SQL,
    ingest.ingest_labeled_points: ingest.TYPED_POINTS_SQL,
    ingest.hot_items_from_text: ingest.HOT_ITEMS_FROM_TEXT_SQL,
    ingest.hot_pages_from_text: ingest.HOT_PAGES_FROM_TEXT_SQL,
    ingest.payment_matches_from_text: ingest.PAYMENT_MATCHES_FROM_TEXT_SQL,
    forecast.linear_forecast_job: forecast.PREDICTED_POINTS_SQL,
    forecast.linear_fit_cross_validation: forecast.CROSS_VALIDATION_SQL,
    forecast.item_view_trends: forecast.ITEM_VIEW_TRENDS_SQL,
    overview.hourly_operations_board: overview.OPERATIONS_BOARD_SQL,
    overview.user_risk_profile: overview.USER_RISK_PROFILE_SQL,
    overview.out_of_order_audit: overview.OUT_OF_ORDER_AUDIT_SQL,
    overview.watermark_losses: overview.WATERMARK_LOSSES_SQL,
}

# test_resuming.py covers these on the edge-case tables, with the input split into chunks.
STREAM_QUERIES = {
    items.hot_items_job: items.HOT_ITEMS_SQL,
    items.hot_items_sql_job: items.NUMBERED_HOT_ITEMS_SQL,
    items.hot_items_table_job: items.RANKED_ITEM_COUNTS_SQL,
    pages.hot_pages_job: pages.LIVE_HOT_PAGES_SQL,
    pages.late_count_updates: pages.LATE_COUNT_UPDATES_SQL,
    pages.late_page_requests: pages.LATE_PAGE_REQUESTS_SQL,
    traffic.page_views_job: traffic.HOURLY_PAGE_VIEWS_SQL,
    traffic.unique_visitors_job: traffic.HOURLY_UNIQUE_VISITORS_SQL,
    traffic.unique_visitors_bitmap_job: traffic.HOURLY_OCCUPIED_SLOTS_SQL,
    traffic.running_unique_visitors: traffic.RUNNING_UNIQUE_VISITORS_SQL,
    traffic.sliding_unique_visitors_stream: traffic.SLIDING_TRAFFIC_SQL,
    traffic.category_behavior_counts: traffic.CATEGORY_BEHAVIOR_COUNTS_SQL,
    marketing.channel_marketing_job: marketing.CHANNEL_BEHAVIOR_COUNTS_SQL,
    marketing.marketing_total_job: marketing.MARKETING_TOTAL_COUNTS_SQL,
    ads.blacklist_warnings: ads.BLACKLIST_WARNINGS_SQL,
    ads.ad_clicks_by_province_job: ads.AD_CLICKS_BY_PROVINCE_SQL,
    logins.login_fail_pairs_job: logins.LOGIN_FAIL_PAIRS_SQL,
    logins.login_fail_sequences_job: logins.LOGIN_FAIL_SEQUENCES_SQL,
    logins.login_fail_bursts: logins.LOGIN_FAIL_BURSTS_SQL,
    logins.login_alerts_stream: logins.LOGIN_ATTACKS_SQL,
    logins.login_fails_by_address_stream: logins.LOGIN_FAILS_BY_ADDRESS_SQL,
    logins.late_logins: logins.LATE_LOGINS_SQL,
    orders.order_timeout_job: orders.ORDER_OUTCOMES_SQL,
    orders.order_settlement_stream: orders.ORDER_SETTLEMENTS_SQL,
    payments.pay_receipt_join_job: payments.PAY_RECEIPT_PAIRS_SQL,
    payments.reconcile_payments_job: payments.RECONCILED_PAYMENTS_SQL,
    ingest.land_log_lines: ingest.FILE_MANIFEST_SQL,
    forecast.linear_fit_stream: forecast.FITTED_LINE_SQL,
}

SQL_BY_QUERY = BATCH_QUERIES | STREAM_QUERIES


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_tables(query, spark, sample, side_by_side):
    def compare(query):
        return assert_matches_sql(query(spark, sample), sample, SQL_BY_QUERY[query])

    assert side_by_side(compare) > 0


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_query_matches_sql_on_edge_case_tables(query, spark, awkward, side_by_side):
    def compare(query):
        return assert_matches_sql(query(spark, awkward), awkward, SQL_BY_QUERY[query])

    assert side_by_side(compare) > 0
