"""Tests that validate models against brute-force implementations, holdout data and simulated effects."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from random import Random

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from bannerlake.defaults import FIRST_ORDER
from bannerlake.functions.measures import is_click
from bannerlake.jobs import JOB_GROUPS, JOBS
from bannerlake.models.budgets import allocate_budgets, fit_response_curves
from bannerlake.models.clicks import (
    ClickModel,
    click_probability_model,
    get_labelled_impressions,
)
from bannerlake.models.forecast import hourly_traffic_forecast
from bannerlake.models.incremental_lift import campaign_incremental_lift
from bannerlake.models.recommendations import banner_recommendations
from bannerlake.operators.cleaning import clean_feed
from bannerlake.plans.loaded import Loaded
from bannerlake.sources.feeds import parquet_path, read_feed
from bannerlake.tables import BANNERS, IMPRESSIONS, USERS
from bannerlake.workspace import run_concurrently, create_local_df
from tests.comparing import assert_same_rows, collect_rows, sql_rows
from tests.feeds import impression, write_feeds

INPUT_NAMES = ["sample", "awkward", "empty"]
PREDICTIVE_MODELS = [
    "click_probability_model",
    "install_propensity_model",
    "churn_risk_model",
    "hourly_traffic_forecast",
]
parametrize_all_inputs = pytest.mark.parametrize("input_name", INPUT_NAMES)
parametrize_sample_inputs = pytest.mark.parametrize(
    "input_name", ["sample", "large sample"]
)

FIRST_INSTALLS_SQL = "(SELECT user_id, min(install_timestamp) AS installed_at FROM distinct_installs GROUP BY ALL)"
# Queries for the rows each classifier must score, with the true label as the last column.
SCORED_ROWS_SQL = {
    "click_probability_model": """SELECT banner_id, user_id, event_timestamp, coalesce(is_clicked > 0, false)
        FROM timed_impressions WHERE event_day >= '2024-05-01'""",
    "install_propensity_model": f"""SELECT DISTINCT user_id, coalesce(installed_at < '2024-06-01', false)
        FROM timed_impressions LEFT JOIN {FIRST_INSTALLS_SQL} USING (user_id)
        WHERE event_day < '2024-05-01' AND coalesce(installed_at >= '2024-05-01', true)""",
    "churn_risk_model": """SELECT user_id, coalesce(date_end < '2024-06-01', false)
        FROM profiles WHERE date_create < '2024-05-01' AND coalesce(date_end >= '2024-05-01', true)""",
}


@pytest.fixture(scope="module", autouse=True)
def head_start(runs):
    runs.announce_jobs([job.__name__ for job in JOB_GROUPS["Models"]], INPUT_NAMES)
    runs.announce_jobs(
        [*PREDICTIVE_MODELS, "user_behaviour_clusters"], ["large sample"]
    )


def compute_install_probabilities(
    journeys: list[tuple[list[str], bool]],
) -> dict[str | None, float]:
    """Return the install probability with each campaign removed in turn. The None key holds the baseline."""
    transitions = Counter(
        step
        for campaigns, installed in journeys
        for step in pairwise([None, *campaigns, installed])
    )
    state_index = {
        state: i for i, state in enumerate({source for source, _ in transitions})
    }
    counts = numpy.zeros((len(state_index), len(state_index) + 2))
    for (source, target), count in transitions.items():
        counts[
            state_index[source],
            -1 if target is True else -2 if target is False else state_index[target],
        ] = count
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    # Column c holds each state's install probability when entering state c ends the journey without an install.
    probabilities = numpy.zeros((len(state_index), len(state_index)))
    for _ in range(1500):
        numpy.fill_diagonal(probabilities, 0)
        probabilities = (
            transition_matrix[:, :-2] @ probabilities + transition_matrix[:, -1:]
        )
    return {
        state: float(probabilities[state_index[None], i])
        for state, i in state_index.items()
    }


@parametrize_all_inputs
def test_markov_attribution_matches_brute_force_removal_effects(
    runs, inputs, input_name
):
    query = f"""SELECT list(campaign_id ORDER BY event_timestamp, banner_id), installed_at IS NOT NULL
        FROM timed_impressions LEFT JOIN {FIRST_INSTALLS_SQL} USING (user_id)
        WHERE campaign_id IS NOT NULL AND coalesce(event_timestamp <= installed_at, true)
        GROUP BY user_id, installed_at"""
    journeys = sql_rows(inputs[input_name].folder, query)
    journey_counts = Counter(
        campaign for campaigns, _ in journeys for campaign in set(campaigns)
    )
    probabilities = compute_install_probabilities(journeys)
    removal_effects = {
        campaign: 1 - probabilities[campaign] / probabilities[None]
        for campaign in journey_counts
    }
    scale = sum(installed for _, installed in journeys) / (
        sum(removal_effects.values()) or 1
    )
    expected = [
        (campaign, journey_counts[campaign], effect, effect * scale)
        for campaign, effect in removal_effects.items()
    ]
    assert_same_rows(runs.result("markov_attribution", input_name).rows, expected)


@parametrize_all_inputs
def test_adjusted_lift_matches_alternating_updates_in_pandas(runs, inputs, input_name):
    query = """SELECT user_id, banner_id, coalesce(is_clicked > 0, false)::INT
        FROM loaded_impressions WHERE banner_id IS NOT NULL"""
    impressions_pdf = pandas.DataFrame(
        sql_rows(inputs[input_name].folder, query),
        columns=["user", "banner", "clicked"],
    )
    overall_ctr = impressions_pdf.clicked.mean()
    impressions_pdf["factor"] = 1.0
    for group_key in ["user", "banner"] * 10:
        sums = impressions_pdf.groupby(group_key)[["clicked", "factor"]].transform(
            "sum"
        )
        impressions_pdf["factor"] = (1 + sums.clicked) / (1 + overall_ctr * sums.factor)
    expected = [
        (
            banner,
            len(group),
            clicks,
            float((1 + clicks) / (1 + overall_ctr * len(group))),
            float(group.factor.iloc[0]),
        )
        for banner, group in impressions_pdf.groupby("banner")
        for clicks in [int(group.clicked.sum())]
    ]
    assert_same_rows(
        runs.result("audience_adjusted_banner_lift", input_name).rows, expected
    )


@parametrize_all_inputs
def test_lookalike_scores_match_label_propagation_in_pandas(runs, inputs, input_name):
    query = f"""SELECT DISTINCT user_id, banner_id,
            user_id IN (SELECT user_id FROM labelled_actions WHERE list_contains(label_list, '{FIRST_ORDER}'))
        FROM loaded_impressions WHERE banner_id IS NOT NULL AND is_clicked > 0"""
    edges_pdf = pandas.DataFrame(
        sql_rows(inputs[input_name].folder, query),
        columns=["user", "banner", "is_buyer"],
    )
    user_scores = edges_pdf.is_buyer.astype(float)
    for _ in range(10):
        banner_scores = user_scores.groupby(edges_pdf.banner).transform("mean")
        user_scores = 0.2 * edges_pdf.is_buyer.astype(
            float
        ) + 0.8 * banner_scores.groupby(edges_pdf.user).transform("mean")
    assert_same_rows(
        runs.result("lookalike_scores", input_name).rows,
        set(zip(edges_pdf.user, edges_pdf.is_buyer, user_scores)),
    )


@parametrize_all_inputs
@pytest.mark.parametrize("job", SCORED_ROWS_SQL)
def test_classifier_returns_true_label_and_probability_for_every_row(
    runs, inputs, job, input_name
):
    rows = runs.result(job, input_name).rows
    assert_same_rows(
        [row[:-1] for row in rows],
        sql_rows(inputs[input_name].folder, SCORED_ROWS_SQL[job]),
    )
    assert all(0 < row[-1] < 1 for row in rows)


@parametrize_sample_inputs
@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        ("click_probability_model", 0.6),
        ("install_propensity_model", 0.54),
        ("churn_risk_model", 0.62),
    ],
)
def test_roc_auc_meets_threshold_on_holdout_month(runs, job, least_area, input_name):
    scored_pdf = pandas.DataFrame(
        [row[-2:] for row in runs.result(job, input_name).rows],
        columns=["label", "chance"],
    )
    num_positives = scored_pdf.label.sum()
    auc = (
        scored_pdf.chance.rank()[scored_pdf.label].mean() - (num_positives + 1) / 2
    ) / (len(scored_pdf) - num_positives)
    assert auc >= least_area


@parametrize_sample_inputs
def test_click_model_log_likelihood_beats_overall_ctr_baseline(
    runs, inputs, input_name
):
    query = "SELECT avg(coalesce(is_clicked > 0, false)::INT) FROM timed_impressions WHERE event_day < '2024-05-01'"
    ((ctr,),) = sql_rows(inputs[input_name].folder, query)
    rows = runs.result("click_probability_model", input_name).rows
    assert (
        sum(
            math.log(prob / ctr if clicked else (1 - prob) / (1 - ctr))
            for *_, clicked, prob in rows
        )
        > 0
    )


def generate_feeds_with_random_future(seed: int) -> dict[str, list[tuple]]:
    """Generate feeds that are identical through the end of April and vary by seed afterwards."""
    past_rng = Random(0)
    future_rng = Random(seed)
    feeds = defaultdict(list)
    for user in (f"U{i}" for i in range(150)):
        for month, rng in ((3, past_rng), (4, past_rng), (5, future_rng)):
            event_time = datetime(
                2024, month, past_rng.randint(1, 28), past_rng.randrange(24)
            )
            conflicting_duplicate = impression(
                user, event_time, campaign="C2", flag=rng.randrange(2)
            )
            feeds["raw_impressions"] += [
                impression(user, event_time),
                conflicting_duplicate,
            ]
            feeds["raw_actions"] += [(user, str(event_time), None)] * rng.randrange(3)
            feeds["raw_installs"] += [(user, str(event_time), None)] * (
                rng.random() < 0.2
            )
        past_end_date = past_rng.choice(["2024-04-10", None, None])
        future_end_date = future_rng.choice(["2024-05-10", "2024-07-01", None])
        feeds["raw_users"].append(
            (
                user,
                past_rng.choice("ab"),
                "basic",
                "2023-01-01",
                past_end_date or future_end_date,
            )
        )
    return feeds


@pytest.mark.parametrize("job", PREDICTIVE_MODELS)
def test_future_data_does_not_leak_into_predictions(spark, tmp_path, job):
    options = (
        {"week_start": date(2024, 5, 1)} if job == "hourly_traffic_forecast" else {}
    )

    def get_predictions(seed: int) -> list[tuple]:
        feeds = generate_feeds_with_random_future(seed)
        if options:
            feeds["raw_impressions"] += [
                impression(f"U{i}", "2024-05-03") for i in range(50 * seed)
            ]
        input_dir = write_feeds(tmp_path / str(seed), **feeds)
        return [
            (*row[:-2], row[-1])
            for row in collect_rows(JOBS[job](spark, input_dir, **options))
        ]

    assert_same_rows(*run_concurrently(spark, get_predictions, [1, 2]))


def test_click_model_trained_only_on_march_predicts_near_march_ctr(spark, tmp_path):
    march_rows = [
        impression(f"U{i}", "2024-03-05", flag=int(i % 20 == 0)) for i in range(400)
    ]
    input_dir = write_feeds(
        tmp_path, raw_impressions=[*march_rows, impression("new", "2024-05-05")]
    )
    assert click_probability_model(
        spark, input_dir
    ).first().probability == pytest.approx(0.05, abs=0.015)


def test_reloaded_click_model_produces_same_scores(spark, tmp_path):
    input_dir = write_feeds(tmp_path, **generate_feeds_with_random_future(1))
    path = str(tmp_path / "model")
    scored_df = click_probability_model(spark, input_dir, model_path=path)
    may_df = get_labelled_impressions(Loaded(spark, input_dir)).where(
        "month(event_timestamp) = 5"
    )
    assert_same_rows(
        ClickModel.load(spark, path).score(may_df).select(*scored_df.columns), scored_df
    )


@parametrize_all_inputs
def test_clustering_covers_every_user_and_assigns_identical_features_to_same_cluster(
    runs, inputs, input_name
):
    query = """
        SELECT user_id, count(*) FILTER (kind = 1), count(*) FILTER (flag > 0),
            count(*) FILTER (kind = 2), count(*) FILTER (kind = 3)
        FROM (
            SELECT user_id, 1 AS kind, is_clicked AS flag FROM loaded_impressions
            UNION ALL SELECT user_id, 2, 0 FROM loaded_installs UNION ALL SELECT user_id, 3, 0 FROM loaded_actions)
        GROUP BY ALL"""
    rows = runs.result("user_behaviour_clusters", input_name).rows
    assert_same_rows(
        [row[:-1] for row in rows], sql_rows(inputs[input_name].folder, query)
    )
    assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})
    assert {row[-1] for row in rows} <= set(range(6))


@parametrize_sample_inputs
def test_clusters_explain_most_of_the_variance(runs, input_name):
    users_pdf = pandas.DataFrame(
        [row[1:] for row in runs.result("user_behaviour_clusters", input_name).rows]
    )
    features = numpy.log1p(users_pdf.iloc[:, :4])
    within_cluster_sse = (
        ((features - features.groupby(users_pdf[4]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def get_hourly_counts(input_dir: str) -> dict[datetime, int]:
    query = "SELECT date_trunc('hour', event_timestamp), count(*) FROM timed_impressions GROUP BY ALL"
    return dict(sql_rows(input_dir, query))


@parametrize_all_inputs
def test_forecast_has_every_hour_of_the_week(runs, inputs, input_name):
    counts = get_hourly_counts(inputs[input_name].folder)
    rows = runs.result("hourly_traffic_forecast", input_name).rows
    hours = [datetime(2024, 5, 25) + timedelta(hours=i) for i in range(168)]
    assert sorted(row[:2] for row in rows) == [
        (hour, counts.get(hour, 0)) for hour in hours
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)


@parametrize_sample_inputs
def test_forecast_beats_historical_mean_baseline(runs, inputs, input_name):
    counts = get_hourly_counts(inputs[input_name].folder)
    rows = runs.result("hourly_traffic_forecast", input_name).rows
    historical_counts = [
        count
        for hour, count in counts.items()
        if datetime(2024, 3, 1) <= hour < datetime(2024, 5, 25)
    ]
    baseline_error = sum(
        abs(actual - sum(historical_counts) / (85 * 24)) for _, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for _, actual, forecast in rows)
        <= 0.75 * baseline_error
    )


def test_forecast_uses_old_traffic_and_ignores_outlier_timestamps(spark, tmp_path):
    saturday = datetime(2024, 5, 25, 9)
    impressions = [
        impression(f"U{i}", saturday - timedelta(weeks=age))
        for age in (20, 21, 22)
        for i in range(6)
    ]
    input_dir = write_feeds(
        tmp_path, raw_impressions=[*impressions, impression("U1", "1970-01-03 05:00")]
    )
    forecast = {
        hour: value
        for hour, _, value in collect_rows(hourly_traffic_forecast(spark, input_dir))
        if value > 1e-9
    }
    assert forecast == pytest.approx({saturday: 6})


def test_cold_start_users_are_recommended_their_segments_banner(spark, tmp_path):
    segments = [f"S{i}" for i in range(9)]
    users = [
        (f"{segment} {name}", segment, None, None, None)
        for segment in segments
        for name in ("new", *"abcd")
    ]
    impressions = [
        impression(user, "2024-03-01", banner, flag=int(banner == segment))
        for (user, segment, *_), banner in product(users, segments)
        if "new" not in user
    ]
    banners = [(segment, None, None, None, None) for segment in segments]
    input_dir = write_feeds(
        tmp_path, raw_impressions=impressions, raw_users=users, raw_banners=banners
    )
    recommendations_df = banner_recommendations(spark, input_dir, places=1).select(
        "user_id", "banner_id"
    )
    assert_same_rows(
        recommendations_df, [(f"{segment} new", segment) for segment in segments]
    )


@parametrize_all_inputs
def test_every_user_is_recommended_unseen_catalog_banners(runs, inputs, input_name):
    input_dir = inputs[input_name].folder
    recommendations = defaultdict(list)
    catalog_banners = {
        banner
        for (banner,) in sql_rows(
            input_dir, "SELECT banner_id FROM raw_banners WHERE banner_id IS NOT NULL"
        )
    }
    query = "SELECT user_id, list(banner_id) FROM loaded_impressions FULL JOIN profiles USING (user_id) GROUP BY 1"
    for user, *recommendation in sorted(
        runs.result("banner_recommendations", input_name).rows
    ):
        recommendations[user].append(recommendation)
    for user, seen in sql_rows(input_dir, query):
        unseen = catalog_banners - set(seen)
        probabilities = [prob for *_, prob in recommendations[user]]
        assert [rank for rank, *_ in recommendations[user]] == list(
            range(1, min(len(unseen), 5) + 1)
        )
        assert len({banner for _, banner, _ in recommendations[user]} & unseen) == len(
            recommendations[user]
        )
        assert probabilities == sorted(probabilities, reverse=True) and all(
            0 < prob <= 1 for prob in probabilities
        )


def test_recommendations_recover_holdout_banners_from_preferred_category(
    spark, tmp_path
):
    rng = Random(0)
    impressions = []
    users = []
    holdout_pairs = set()
    banners = {
        category: [f"{category} {i}" for i in range(12)]
        for category in ("sport", "music")
    }
    for i, (preferred, other) in enumerate(
        [("sport", "music"), ("music", "sport")] * 60
    ):
        user = f"U{i}"
        holdout_banners = {
            category: rng.sample(banners[category], 2) for category in banners
        }
        # A fifth of the users declared the wrong segment.
        users.append(
            (user, other if i % 5 == 0 else preferred, "basic", "2023-01-01", None)
        )
        holdout_pairs |= {(user, banner) for banner in holdout_banners[preferred]}
        for category, ctr in ((preferred, 0.7), (other, 0.03)):
            seen = [
                banner
                for banner in banners[category]
                if banner not in holdout_banners[category]
            ]
            impressions += [
                impression(user, "2024-03-01", banner, flag=int(rng.random() < ctr))
                for banner in seen
            ]
    banner_rows = [
        (banner, None, None, None, None)
        for banner_ids in banners.values()
        for banner in banner_ids
    ]
    input_dir = write_feeds(
        tmp_path, raw_impressions=impressions, raw_users=users, raw_banners=banner_rows
    )
    recommended_pairs = set(
        collect_rows(
            banner_recommendations(spark, input_dir, places=2).select(
                "user_id", "banner_id"
            )
        )
    )
    assert len(recommended_pairs & holdout_pairs) >= 0.95 * len(holdout_pairs)


def test_recommended_banners_have_higher_ctr_on_holdout_set(spark, inputs, tmp_path):
    sample_dir = inputs["large sample"].folder
    raw_df = read_feed(spark, sample_dir, IMPRESSIONS.feed)
    is_holdout = F.pmod(F.hash("user_id", "banner_id"), 3) == 0
    raw_df.where(~is_holdout).write.parquet(parquet_path(tmp_path, IMPRESSIONS.feed))
    for table in (BANNERS, USERS):
        read_feed(spark, sample_dir, table.feed).write.parquet(
            parquet_path(tmp_path, table.feed)
        )
    holdout_df = clean_feed(raw_df.where(is_holdout), IMPRESSIONS)
    recommended_df = holdout_df.join(
        banner_recommendations(spark, str(tmp_path)), ["user_id", "banner_id"]
    )
    baseline_ctr, recommended_ctr = (
        df.agg(F.avg(is_click().cast("int"))).first()[0]
        for df in (holdout_df, recommended_df)
    )
    assert recommended_ctr >= 2 * baseline_ctr


@parametrize_all_inputs
def test_lift_equals_observed_minus_expected(runs, input_name):
    rows = runs.result("campaign_incremental_lift", input_name).rows
    assert len({row[:2] for row in rows}) == len(rows)
    for (
        _,
        outcome,
        exposed_days,
        observed,
        expected,
        incremental,
        standard_error,
    ) in rows:
        assert (
            outcome in ("install", "first_order")
            and exposed_days > 0
            and standard_error >= 0
        )
        assert incremental == pytest.approx(observed - expected)


@pytest.mark.parametrize(
    "run_date",
    [date(2024, 6, 1), date(2024, 10, 19)],
    ids=["just after", "20 weeks later"],
)
def test_lift_recovers_true_effect_despite_selection_bias_and_co_exposure(
    spark, tmp_path, run_date
):
    rng = Random(0)
    impressions = []
    installs = []
    incremental_installs = 0
    segments = {f"U{i}": "keen" if i % 2 else "cool" for i in range(6000)}

    def sample_timestamp() -> datetime:
        return datetime(2024, 3, 2) + timedelta(minutes=rng.randrange(84 * 24 * 60))

    for user, segment in segments.items():
        install_times = (
            [sample_timestamp()]
            if rng.random() < (0.4 if segment == "keen" else 0.02)
            else []
        )
        if segment == "keen" and rng.random() < 0.5:
            impressions.append(impression(user, sample_timestamp(), campaign="useless"))
        elif rng.random() < 0.5:
            impressions.append(
                impression(
                    user, exposure_time := sample_timestamp(), campaign="effective"
                )
            )
            if segment == "cool" and rng.random() < 0.5:
                impressions.append(
                    impression(user, exposure_time, "B2", campaign="shown alongside")
                )
            if rng.random() < 0.2 and not (
                install_times and install_times[0] < exposure_time + timedelta(days=7)
            ):
                install_times = [exposure_time + timedelta(days=rng.uniform(0, 7))]
                incremental_installs = incremental_installs + 1
        elif segment == "cool":
            impressions += [
                impression(user, sample_timestamp(), campaign="shown alongside")
                for _ in range(rng.randint(0, 2))
            ]
        installs += [(user, str(ts), None) for ts in install_times]
    users = [(user, segment, None, None, None) for user, segment in segments.items()]
    input_dir = write_feeds(
        tmp_path, raw_impressions=impressions, raw_installs=installs, raw_users=users
    )
    rows = campaign_incremental_lift(spark, input_dir, run_date).collect()
    lifts = {row.campaign_id: row for row in rows if row.observed}
    assert lifts["effective"].incremental == pytest.approx(
        incremental_installs, rel=0.15
    )
    for campaign in ("useless", "shown alongside"):
        assert abs(lifts[campaign].incremental) < 3 * lifts[campaign].standard_error


@parametrize_all_inputs
def test_reallocation_preserves_total_active_budget_without_reducing_installs(
    runs, inputs, input_name
):
    columns = [
        "campaign",
        "elasticity",
        "budget",
        "proposed",
        "installs",
        "expected",
        "at_bound",
    ]
    allocation_pdf = pandas.DataFrame(
        runs.result("budget_reallocation", input_name).rows, columns=columns
    )
    assert (
        allocation_pdf.campaign.is_unique
        and allocation_pdf.proposed.sum() == pytest.approx(allocation_pdf.budget.sum())
    )
    assert (
        (allocation_pdf.proposed / allocation_pdf.budget)
        .between(0.5 - 1e-9, 2 + 1e-9)
        .all()
    )
    assert allocation_pdf.expected.sum() >= allocation_pdf.installs.sum()
    assert list(allocation_pdf.at_bound) == [
        round(ratio, 9) in (0.5, 2)
        for ratio in allocation_pdf.proposed / allocation_pdf.budget
    ]
    query = "SELECT campaign_id FROM loaded_campaigns WHERE end_date < '2024-06-01' OR start_date > '2024-06-01'"
    assert not {
        campaign for (campaign,) in sql_rows(inputs[input_name].folder, query)
    } & set(allocation_pdf.campaign)


def test_response_curves_recover_true_elasticities(spark):
    rng = numpy.random.default_rng(0)
    true_elasticities = {"flat": 0.3, "steep": 0.8}
    daily_rows = [
        (campaign, num_impressions, int(rng.poisson(3 * num_impressions**elasticity)))
        for campaign, elasticity in true_elasticities.items()
        for num_impressions in range(100, 9100, 100)
    ]
    curves_df = fit_response_curves(
        create_local_df(
            spark, daily_rows, "campaign_id string, impressions long, installs long"
        )
    )
    assert dict(
        collect_rows(curves_df.select("campaign_id", "elasticity"))
    ) == pytest.approx(true_elasticities, abs=0.06)


def test_allocation_is_no_worse_than_a_grid_search(spark):
    curves = [("a", 0.3, 100.0, 20.0), ("b", 0.6, 200.0, 25.0), ("c", 0.8, 300.0, 10.0)]

    def predict_installs(budgets) -> float:
        return sum(
            installs * (new / old) ** elasticity
            for new, (_, elasticity, old, installs) in zip(budgets, curves)
        )

    curves_df = create_local_df(
        spark,
        curves,
        "name string, elasticity double, current_budget double, current_installs double",
    )
    proposed = [
        row[-1]
        for row in sorted(collect_rows(allocate_budgets(curves_df, largest_change=2.0)))
    ]
    grid = [
        (a, b, 600 - a - b)
        for a, b in product(range(50, 201), range(100, 401))
        if 600 - a - b >= 150
    ]
    assert (
        sum(proposed) == pytest.approx(600)
        and predict_installs(proposed) >= max(map(predict_installs, grid)) - 1e-6
    )
