"""Registry of built-in jobs. Each takes a SparkSession and an input, and returns a DataFrame.

Jobs whose second parameter is `folder` read raw feeds. Jobs whose second parameter is `source`
also accept a store populated by a refresh.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bannerlake.models import (
    budgets,
    clicks,
    forecast,
    incremental_lift,
    path_attribution,
    propagation,
    propensity,
    recommendations,
    segments,
)
from bannerlake.plans import (
    erasure,
    late_impressions,
    layout,
    loads,
    mart,
    refresh,
    retargeting,
    targets,
    users,
)
from bannerlake.quality import facts, feeds, monitoring
from bannerlake.reports import (
    app_usage,
    attribution,
    audience,
    costs,
    delivery,
    fraud,
    subscribers,
)
from bannerlake.sketches import distributions, membership, reach, similarity
from bannerlake.sources import exports
from bannerlake.streaming import conversions, impressions, intake

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Full loads": (
        loads.load_impressions,
        loads.load_installs,
        loads.load_actions,
        loads.load_banners,
        loads.load_campaigns,
        loads.load_users,
        refresh.refresh_all,
        refresh.refresh_from_csv_exports,
        refresh.refresh_restart,
        targets.write_save_modes,
        targets.database_reload,
        targets.nightly_database_refresh,
    ),
    "CSV exports": (
        exports.read_csv_exports,
        exports.normalize_headers,
        exports.check_export_columns,
        exports.align_export_records,
    ),
    "Later deliveries": (
        late_impressions.merge_late_impressions,
        late_impressions.update_campaign_metrics,
        late_impressions.backfill_daily_totals,
        late_impressions.refresh_merge_report,
        users.guarded_reload,
        users.quarantine_user_rows,
        users.diff_user_exports,
        users.upsert_users,
        users.user_history,
    ),
    "Stored facts": (
        layout.layout_fact_tables,
        layout.lookup_user_timelines,
        layout.lookup_campaign_period,
        mart.impression_mart,
        erasure.erase_former_users,
        retargeting.export_retargeting_lists,
    ),
    "Data quality": (
        feeds.check_primary_keys,
        feeds.check_column_limits,
        feeds.parse_failure_audit,
        feeds.profile_feeds,
        facts.duplicate_conflicts,
        facts.orphan_references,
        facts.id_spelling_variants,
        facts.reconcile_campaign_totals,
        monitoring.feed_volume_gaps,
        monitoring.delivery_drift,
        monitoring.resent_export_files,
    ),
    "Delivery and cost": (
        costs.campaign_daily_performance,
        costs.campaign_flight_cost,
        costs.campaign_delivery_gaps,
        delivery.delivery_cube,
        delivery.daypart_performance,
        delivery.creative_performance,
        delivery.top_banners_per_campaign,
        delivery.banner_significance,
        delivery.click_rate_anomalies,
    ),
    "Audiences": (
        audience.audience_targeting_match,
        audience.reach_frequency,
        audience.frequency_response,
        audience.frequency_cap_excess,
        audience.cumulative_reach,
        audience.exclusive_reach,
        audience.campaign_audience_overlap,
        audience.impression_sessions,
        subscribers.user_activity_summary,
        subscribers.subscriber_base_monthly,
    ),
    "Attribution and fraud": (
        attribution.last_click_attribution,
        attribution.multi_touch_attribution,
        attribution.campaign_acquisition_cost,
        attribution.install_source_check,
        attribution.conversion_funnel,
        fraud.click_burst_users,
        fraud.valid_click_costs,
        fraud.click_rings,
        fraud.install_timing_check,
    ),
    "App use": (
        app_usage.install_cohort_retention,
        app_usage.time_to_first_order,
        app_usage.daily_action_counts,
        app_usage.action_transitions,
        app_usage.active_app_users,
    ),
    "Streams": (
        intake.stream_export_ingest,
        intake.stream_late_impressions,
        impressions.stream_load_impressions,
        impressions.stream_campaign_metrics,
        impressions.stream_hourly_banner_delivery,
        impressions.stream_impression_sessions,
        conversions.stream_click_install_matches,
        conversions.stream_user_milestones,
    ),
    "Estimates": (
        reach.approx_campaign_reach,
        reach.approx_rolling_reach,
        distributions.approx_install_delay_quantiles,
        distributions.approx_frequent_ids,
        similarity.approx_similar_banner_audiences,
        membership.approx_installer_suppression,
    ),
    "Models": (
        path_attribution.markov_attribution,
        propagation.audience_adjusted_banner_lift,
        propagation.lookalike_scores,
        clicks.click_probability_model,
        propensity.install_propensity_model,
        propensity.churn_risk_model,
        segments.user_behaviour_clusters,
        forecast.hourly_traffic_forecast,
        recommendations.banner_recommendations,
        incremental_lift.campaign_incremental_lift,
        budgets.budget_reallocation,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
