"""Evaluate the models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.learning import queries, recommend
from tallyhouse.learning.automation import (
    detect_automation,
    score_accounts,
    exclude_automated_accounts,
)
from tallyhouse.learning.forecast import forecast_pushes
from tallyhouse.learning.placement import classify_placement
from tallyhouse.learning.retention import predict_return
from tallyhouse.learning.segments import segment_users
from tallyhouse.periods import ONE_DAY, Days
from tallyhouse.sources.dataset import Dataset
from tests.building import at, day, write_tables
from tests.comparing import assert_rows

CUTOFF = date(2015, 2, 15)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def activity(sample) -> pd.DataFrame:
    return sample.facts.activity().toPandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir, activity):
    train = activity[activity.event_date < CUTOFF]
    holdout = activity[activity.event_date >= CUTOFF]
    seen = train.groupby("actor").repo.agg(set)
    relevant = holdout.groupby("actor").repo.agg(set)
    popular = (-train.groupby("repo").actor.nunique()).sort_values(kind="stable").index
    result = queries.recommend_repositories(spark, sample_dir).toPandas()
    recommended = result.groupby("actor").repo.agg(set)
    baseline = {
        actor: {*[r for r in popular if r not in repos][:10]}
        for actor, repos in seen.items()
    }

    def count_hits(suggestions) -> int:
        return sum(
            bool(suggestions[actor] & relevant.get(actor, set()))
            for actor in seen.index
        )

    assert set(recommended.index) == set(seen.index)
    assert all(
        len(repos & set(popular) - seen[actor]) == 10
        for actor, repos in recommended.items()
    )
    assert count_hits(recommended) >= 2 * count_hits(baseline) > 0


def test_recommendations_match_brute_force_scoring(build, monkeypatch):
    monkeypatch.setattr(recommend, "POSITIONS_PER_PAGE", 4)
    monkeypatch.setattr(recommend, "READERS_PER_SHARD", 2)
    rng = Random(6)
    repos = [f"{owner}/{number}" for owner in ("o", "p", "") for number in range(7)]
    pairs = {(f"a{rng.randrange(15)}", rng.choice(repos)) for _ in range(70)}
    pairs |= {("all", repo) for repo in repos} | {
        ("nearly all", repo) for repo in repos[2:]
    }
    seen = defaultdict(set)
    for actor, repo in pairs:
        seen[actor].add(repo)
    owners = {
        actor: Counter(repo.split("/")[0] for repo in seen[actor]) for actor in seen
    }
    top_owner = {
        actor: min(counts, key=lambda o: (-counts[o], o))
        for actor, counts in owners.items()
    }

    def score(actor: str, repo: str) -> float:
        peer_repos = [r for a, r in pairs if top_owner[a] == top_owner[actor]]
        all_repos = [r for _, r in pairs]
        return 0.5 * all_repos.count(repo) / len(pairs) + 0.5 * peer_repos.count(
            repo
        ) / len(peer_repos)

    def get_top_repos(actor: str) -> list[str]:
        return sorted(
            set(repos) - seen[actor], key=lambda repo: (-score(actor, repo), repo)
        )[:4]

    expected = [
        (a, rank, r, score(a, r))
        for a in seen
        for rank, r in enumerate(get_top_repos(a), 1)
    ]
    pushes = [(at("23:59:59"), *pair, "", 1) for pair in pairs]
    pushes += [
        (at("00:00", 2), actor, "o/later", "", 1) for actor in ("a1", "a2", "newcomer")
    ]
    assert_rows(recommend.recommend(build.facts(pushes), day(2), k=4), expected)


def test_sharding_limits_join_key_skew_for_popular_repositories(build, monkeypatch):
    max_key_counts = []
    original_positions_to_read = recommend._positions_to_read

    def spy_positions_to_read(*args):
        positions = original_positions_to_read(*args)
        max_key_counts.extend(
            positions.groupBy("position", "shard").count().agg(F.max("count")).first()
        )
        return positions

    monkeypatch.setattr(recommend, "_positions_to_read", spy_positions_to_read)
    pushes = [
        (at("10:00"), f"a{number}", f"o/{number % 30}", "", 1) for number in range(5000)
    ]
    assert recommend.recommend(build.facts(pushes), day(2)).count() == 50_000
    assert max_key_counts[0] < 1.5 * recommend.READERS_PER_SHARD


def test_return_model_meets_auc_and_brier_thresholds_without_leakage(
    spark, sample, activity
):
    result = (
        queries.predict_contributor_return(spark, sample.folder)
        .toPandas()
        .set_index("actor")
    )
    train = activity[activity.event_date < CUTOFF]
    assert (
        result.last_seen.to_dict() == train.groupby("actor").created_at.max().to_dict()
    )
    returning_actors = set(activity[activity.event_date >= CUTOFF].actor) & set(
        train.actor
    )
    assert set(result.index[result.returned]) == returning_actors

    recency_auc = compute_roc_auc(result.last_seen, result.returned)
    assert compute_roc_auc(result.probability, result.returned) > recency_auc - 0.02
    assert (
        (result.probability - result.returned) ** 2
    ).mean() < 0.8 * result.returned.var()

    train_only_result = predict_return(
        sample.facts.on_days(Days(last=CUTOFF - ONE_DAY)), CUTOFF
    )
    probabilities = dict(train_only_result.select("actor", "probability").collect())
    assert probabilities == pytest.approx(result.probability.to_dict(), rel=1e-9)


def test_return_probability_defaults_to_half_with_insufficient_history(build):
    predicted = predict_return(
        build.facts([(at("10:00"), "ann", "o/a", "", 1)]), day(2)
    )
    assert_rows(predicted, [("ann", at("10:00"), False, 0.5)])


def test_forecast_beats_naive_baselines_without_leakage(spark, sample, activity):
    cutoff = date(2015, 2, 22)
    result = (
        queries.forecast_repository_pushes(spark, sample.folder)
        .toPandas()
        .set_index("repo")
    )
    pushes = activity[activity.is_push]
    assert set(result.index) == set(pushes[pushes.event_date < cutoff].repo)
    for column, start in [
        ("previous_pushes", cutoff - 7 * ONE_DAY),
        ("actual_pushes", cutoff),
    ]:
        counts = Counter(
            pushes[pushes.event_date.between(start, start + 6 * ONE_DAY)].repo
        )
        assert result[column].to_dict() == {repo: counts[repo] for repo in result.index}

    def compute_mae(forecast) -> float:
        return (result.actual_pushes - forecast).abs().mean()

    assert (result.forecast >= 0).all()
    assert compute_mae(result.forecast) < 0.9 * min(
        compute_mae(result.previous_pushes), compute_mae(0)
    )
    train_only_result = forecast_pushes(
        sample.facts.on_days(Days(last=cutoff - ONE_DAY)).pushes, cutoff
    )
    assert (
        dict(train_only_result.select("repo", "forecast").collect())
        == result.forecast.to_dict()
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir, activity):
    result = queries.segment_contributors(spark, sample_dir).toPandas()
    result = result.set_index("actor").sort_index()
    users = activity.assign(weekend=activity.created_at.dt.weekday >= 5).groupby(
        "actor"
    )
    features = [
        users.size(),
        users.repo.nunique(),
        1 - users.is_push.mean(),
        users.weekend.mean(),
    ]
    assert np.allclose(result.drop(columns="segment"), np.column_stack(features))

    points = np.column_stack([*np.log(features[:2]), *features[2:]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert ((points - centroids[result.segment]) ** 2).sum() < 0.45 * (points**2).sum()


def test_identical_users_share_a_segment(build):
    facts = build.facts(
        [(at("10:00"), actor, "o/a", "", 1) for actor in ("ann", "bob", "")]
    )
    assert len({row.segment for row in segment_users(facts).collect()}) == 1


def test_placement_beats_majority_class_without_label_leakage(spark, sample):
    result = queries.classify_sensor_placement(spark, sample.folder).toPandas()
    labelled = result[result.out_in.isin(["In", "Out"])]
    baseline_accuracy = labelled.out_in.value_counts(normalize=True).max()
    assert len(result) > len(labelled)
    assert (labelled.predicted == labelled.out_in).mean() > baseline_accuracy + 0.1

    masked_label = when(~col("noted_date").rlike("-201[89]"), col("out_in"))
    masked_result = classify_placement(
        sample.readings.withColumn("out_in", masked_label), date(2018, 1, 1)
    )
    probabilities = sorted(masked_result.toPandas().indoor_probability)
    assert np.allclose(probabilities, sorted(result.indoor_probability))


def test_detects_exactly_the_bots_in_the_sample(sample, activity):
    # Account names are not model features, so the sample's "-bot" suffix can serve as ground truth.
    bots = {actor for actor in activity.actor if actor.endswith("-bot")}
    accounts = detect_automation(sample.facts).collect()
    assert {row.actor for row in accounts} == set(activity.actor)
    assert {row.actor for row in accounts if row.is_automated} == bots != set()
    human_event_count = exclude_automated_accounts(sample.facts).activity().count()
    assert human_event_count == (~activity.actor.isin(bots)).sum()


def generate_synthetic_pushes() -> list[tuple]:
    rng, start = Random(8), at("00:00")
    offsets_by_actor = {
        "burst": [4 * n for n in range(20_000)],
        "nightly": [86_400 * n + 3 * 3600 for n in range(8)],
        "sleepless": rng.sample(range(50 * 86_400), 60),
        "busy": [
            86_400 * (n // 40) + rng.randrange(9 * 3600, 19 * 3600) for n in range(2000)
        ],
        "once": [0],
    }
    return [
        (start + timedelta(seconds=offset), actor, f"o/{offset % 3}", "", 1)
        for actor in offsets_by_actor
        for offset in set(offsets_by_actor[actor])
    ]


def test_single_extreme_feature_flags_a_bot_and_every_account_is_scored(build):
    accounts = detect_automation(build.facts(generate_synthetic_pushes())).collect()
    assert {row.actor for row in accounts if not row.is_automated} == {"busy", "once"}
    assert sum(row.automation_score >= 0 for row in accounts) == 5


def test_human_repository_stats_excludes_bots(spark, tmp_path):
    bot_pushes = [(at("03:00", number), "job", "o/a", "", 50) for number in range(1, 9)]
    pushes = [(at("10:00"), "ann", "o/a", "", 2), (at("11:20"), "bob", "o/a", "", None)]
    pull_requests = [
        (at("03:00:01"), "job", "o/a", 9, "opened"),
        (at("12:40"), "ann", "o/a", 3, "opened"),
        (at("13:10"), "cy", "o/a", 2, "opened"),
        (at("09:00", 2), "cy", "o/a", 2, "closed"),
    ]
    data_dir = write_tables(
        tmp_path, stored_pushes=bot_pushes + pushes, stored_pull_requests=pull_requests
    )
    day1_row = (
        day(1),
        "o/a",
        2,
        2,
        at("11:20"),
        2,
        2,
        3,
        at("13:10"),
        None,
        None,
        None,
    )
    day2_row = (day(2), "o/a", *[None] * 7, 1, 2, at("09:00", 2))
    assert_rows(queries.human_repository_stats(spark, data_dir), [day1_row, day2_row])


def test_bot_predictions_agree_with_later_moderator_labels(spark, sample):
    supervised = queries.classify_reported_accounts(spark, sample.folder)
    unsupervised = score_accounts(sample.table("reported_events")).select(
        "actor", "is_automated"
    )
    result = (
        supervised.join(unsupervised, "actor").dropna(subset="later_opinion").toPandas()
    )
    assert (result.is_automated == result.later_opinion).mean() > 0.9
    assert ((result.machine_probability > 0.5) == result.later_opinion).mean() > 0.93
