"""Registry of jobs that can be run by name."""

from tallyshelf.plans.ads import (
    advertisers,
    campaign_stats,
    campaigns,
    reconciliation,
    spend,
    sponsored,
)
from tallyshelf.plans.attribution import analysis, estimates, mailbox, risk
from tallyshelf.plans.attribution import loads as conversion_loads
from tallyshelf.plans.cards import details, status
from tallyshelf.plans.catalog import conflicts, identity, products
from tallyshelf.plans.content import checklist, media, ratings, requests
from tallyshelf.plans.database import loads as database_loads
from tallyshelf.plans.landing import json_checks
from tallyshelf.plans.managers import publication, scorecard
from tallyshelf.plans.reviews import model, reports, topics
from tallyshelf.plans.sales import assortment, forecast, orders, prices
from tallyshelf.plans.stock import cover, digests, low_stock, margins
from tallyshelf.plans.worksheets import checks
from tallyshelf.plans.worksheets import loads as sheet_loads
from tallyshelf.streaming import ads as ads_streams
from tallyshelf.streaming import attribution as attribution_streams
from tallyshelf.streaming import content as content_streams
from tallyshelf.streaming import reviews as reviews_streams
from tallyshelf.streaming import stock as stock_streams

JOBS = {
    job.__name__: job
    for job in (
        advertisers.advertiser_report,
        advertisers.api_failure_log,
        campaign_stats.campaign_stats_load,
        campaigns.advertiser_requests,
        campaigns.campaign_daily_latest,
        campaigns.campaign_names,
        campaigns.campaign_restatements,
        campaigns.report_page_rows,
        campaigns.report_pull_status,
        reconciliation.load_key_reconciliation,
        spend.ad_spend_alerts,
        spend.ad_spend_by_channel,
        spend.product_ad_returns,
        sponsored.sponsored_ads_load,
        sponsored.sponsored_file_check,
        sponsored.sponsored_withdrawals,
        analysis.activation_cohorts,
        analysis.conversion_key_violations,
        analysis.fraud_leaks,
        analysis.fraud_rate_by_source,
        analysis.fraud_report_delays,
        analysis.late_fraud_retractions,
        estimates.approx_campaign_devices,
        estimates.approx_fraud_screen,
        estimates.approx_install_delays,
        conversion_loads.clean_conversions_load,
        conversion_loads.conversion_load_audit,
        conversion_loads.conversions_daily_upsert,
        conversion_loads.conversions_upsert,
        conversion_loads.fraud_blocklist_load,
        conversion_loads.fraud_purge_preview,
        mailbox.mail_attachment_list,
        mailbox.mail_conversions_load,
        mailbox.mail_csv_rows,
        mailbox.mail_feed_arrivals,
        mailbox.mail_feed_files,
        mailbox.mail_skipped_files,
        mailbox.newest_messages,
        risk.fraud_risk_model,
        details.card_commissions,
        details.card_errors,
        details.card_errors_by_position,
        status.card_status_report,
        status.card_status_summary,
        status.report_column_widths,
        conflicts.catalog_conflicts,
        identity.product_identity_groups,
        products.first_shipments,
        products.manager_directory,
        checklist.content_rating_report,
        checklist.watchlist_skus,
        media.media_gap_priorities,
        media.media_gap_report,
        ratings.content_rating_changes,
        ratings.rating_conditions_load,
        requests.sku_request_batches,
        database_loads.database_warehouse_load,
        json_checks.json_value_rejects,
        publication.report_publication,
        scorecard.listing_scorecard,
        model.negative_review_model,
        reports.negative_reviews_report,
        reports.review_scores_by_manager,
        topics.review_complaint_topics,
        assortment.assortment_classes,
        forecast.demand_forecast,
        orders.approx_best_sellers,
        orders.daily_sales_trend,
        orders.order_rollup,
        orders.orders_with_catalog,
        orders.unmatched_order_skus,
        prices.price_periods,
        prices.revenue_at_order_price,
        cover.item_supply,
        cover.marketplace_stock,
        cover.stock_cover,
        digests.low_stock_cards,
        digests.manager_digest_pages,
        digests.manager_digests,
        low_stock.low_stock_report,
        low_stock.replenishment_needs,
        margins.ozon_margins,
        margins.wb_margins,
        checks.sheet_cell_rejects,
        checks.sheet_header_check,
        sheet_loads.product_dictionary_load,
        sheet_loads.search_ads_load,
        sheet_loads.shopping_ads_load,
        sheet_loads.site_daily_load,
        sheet_loads.social_ads_load,
        sheet_loads.worksheets_warehouse_run,
        ads_streams.stream_campaign_refresh,
        ads_streams.stream_sponsored_refresh,
        attribution_streams.stream_fraud_filter,
        attribution_streams.stream_mail_intake,
        content_streams.stream_rating_refresh,
        reviews_streams.stream_negative_reviews,
        reviews_streams.stream_review_alerts,
        stock_streams.stream_low_stock,
    )
}
