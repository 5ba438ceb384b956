"""Validate each model against held-out data, synthetic ground truth or a closed-form solution."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pytest

from tallymill.models import forecast, hosts, topics, volume
from tallymill.models.clustering import with_cluster
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tallymill.plans.catalog import QUERIES
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.tables import SCHEMAS
from tests.builders import (
    timestamp_at,
    collect_column,
    make_df,
    make_log_line,
    make_requests_df,
)
from tests.comparison import assert_same_rows, fetch_sql_rows


def test_host_clusters_have_low_within_cluster_variance(spark, medium_data):
    clustered_df = QUERIES["host_clusters"](spark, medium_data)
    features_sql = f"""
        WITH {REQUESTS_CTE}
        SELECT host, count(*), count(DISTINCT day), avg(is_gif::INT), avg((status <> 200)::INT) FROM requests GROUP BY 1
    """
    assert_same_rows(
        clustered_df.drop("cluster"), fetch_sql_rows(medium_data, features_sql)
    )

    rows = np.array([row[1:] for row in clustered_df.collect()])
    points, clusters = np.column_stack([np.log(rows[:, :2]), rows[:, 2:4]]), rows[
        :, 4
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() > 0.97
    assert ((points - centroids[clusters]) ** 2).sum() < 0.5 * (points**2).sum()


def test_hosts_with_identical_features_share_a_cluster():
    requests_df = make_requests_df(
        make_log_line(host, timestamp_at(0)) for host in "abc"
    )
    assert collect_column(hosts.host_clusters(requests_df), "cluster") == [0, 0, 0]


def test_clustering_handles_fewer_distinct_points_than_clusters():
    clusters = dict(
        hosts.host_clusters(
            make_requests_df(make_log_line(h, timestamp_at(0)) for h in "abcc")
        )["host", "cluster"].collect()
    )
    assert clusters["a"] == clusters["b"] != clusters["c"]


def test_returning_hosts_get_higher_probabilities(spark, large_data):
    predictions = QUERIES["host_return_model"](spark, large_data).collect()
    positive_scores, negative_scores = [
        np.array([row.probability for row in predictions if row.returned is label])
        for label in (True, False)
    ]
    assert len(predictions) >= 500 and all(
        0 <= row.probability <= 1 for row in predictions
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.65


def test_holdout_month_does_not_leak_into_return_probabilities(spark, medium_data):
    requests_df = load_requests(spark, medium_data)
    full_predictions, filtered_predictions = [
        hosts.host_return_model(df).collect()
        for df in (requests_df, requests_df.where("ts < '2024-03-01' OR status = 404"))
    ]
    assert sum(row.returned for row in full_predictions) > sum(
        row.returned for row in filtered_predictions
    )
    probabilities = [
        {row.host: row.probability for row in predictions}
        for predictions in (full_predictions, filtered_predictions)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_return_probabilities_without_training_data():
    requests_df = make_requests_df(
        make_log_line(host, timestamp_at(day * 86400))
        for host, day in [("a", 0), ("a", 1), ("b", 0), ("a", 40)]
    )
    assert_same_rows(
        hosts.host_return_model(requests_df),
        [("a", 2, True, 2 / 3), ("b", 1, False, 0.5)],
    )


def test_forecast_outperforms_mean_baseline(spark, large_data):
    predictions = sorted(
        QUERIES["hourly_traffic_forecast"](spark, large_data).collect()
    )
    hourly_counts_sql = f"WITH {REQUESTS_CTE} SELECT date_trunc('hour', ts), count(*) FROM requests GROUP BY 1"
    actual = dict(fetch_sql_rows(large_data, hourly_counts_sql))
    holdout_start = max(actual).replace(hour=0) - timedelta(days=27)
    hours = [holdout_start + timedelta(hours=hour) for hour in range(672)]
    assert [row[:2] for row in predictions] == [
        (hour, actual.get(hour, 0)) for hour in hours
    ]

    train_mean = sum(n for hour, n in actual.items() if hour < holdout_start) / (
        24 * (holdout_start.date() - min(actual).date()).days
    )
    squared_error = sum((row.forecast - row.n_requests) ** 2 for row in predictions)
    assert squared_error < 0.9 * sum(
        (train_mean - row.n_requests) ** 2 for row in predictions
    )


def test_forecast_learns_weekly_seasonality_from_training_data_only():
    friday_lines = [
        make_log_line("h", timestamp_at(week * 7 * 86400 + 3600)) for week in range(8)
    ] * 3
    holdout_spike_lines = [make_log_line("h", timestamp_at(83 * 86400))] * 50
    forecast_df = forecast.hourly_traffic_forecast(
        make_requests_df(friday_lines + holdout_spike_lines)
    ).where("forecast > 0")
    assert_same_rows(
        forecast_df,
        [(timestamp_at(week * 7 * 86400 + 3600), 0, 3.0) for week in range(8, 12)],
    )


def test_forecast_is_zero_without_training_data():
    assert (
        collect_column(
            forecast.hourly_traffic_forecast(
                make_requests_df([make_log_line("h", timestamp_at(0))])
            ),
            "forecast",
        )
        == [0.0] * 672
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_volume_predictions_match_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT symbol, trade_date, ln(max(volume)), ln(max(high_price)) FROM stock_prices
        WHERE trade_date IS NOT NULL AND volume > 0 AND high_price > 0 GROUP BY ALL ORDER BY ALL
        """,
    )
    examples = [
        (current[:3], [1, *previous[2:]])
        for previous, current in zip(daily_rows, daily_rows[1:])
        if previous[0] == current[0]
    ]
    test_year = max(day.year for (_, day, _), _ in examples)
    features, targets = zip(
        *[
            (feature_vector, target)
            for (_, day, target), feature_vector in examples
            if day.year < test_year
        ]
    )
    weights = np.linalg.lstsq(np.array(features), np.array(targets))[0]
    expected = [
        (*row, float(weights @ feature_vector))
        for row, feature_vector in examples
        if row[1].year == test_year
    ]
    assert_same_rows(QUERIES["next_volume_model"](spark, data_dir), expected)


@pytest.mark.parametrize(
    "high_of", [lambda daily_volume: 0.1, lambda daily_volume: 3.0 * daily_volume**2]
)
def test_volume_is_not_predicted_from_constant_or_collinear_features(high_of):
    rows = [
        ("A", date(2019, 12, 20) + timedelta(day), None, high_of(day), None, None, day)
        for day in range(1, 15)
    ]
    assert (
        collect_column(
            volume.next_volume_model(make_df(rows, SCHEMAS["stock_prices"])),
            "predicted",
        )
        == [None] * 3
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_recovers_synthetic_topics(as_if_large, seed):
    rng = random.Random(3)
    topic_names = ("sea", "farm", "city")
    lines = [
        (
            f"{topic_name}-{doc_id}",
            " ".join(
                ["the"] * 30 + [f"{topic_name}{rng.randrange(15)}" for _ in range(60)]
            ),
        )
        for topic_name in topic_names
        for doc_id in range(12)
    ]
    corpus_df = make_df(
        [*lines, ("blank-0", ""), ("common-0", "the")], "file_name string, line string"
    )
    mixtures = defaultdict(list)
    for row in topics.corpus_topics(
        corpus_df, n_topics=3, n_leading_words=5, seed=seed
    ).collect():
        mixtures[row.file_name].append(row)

    assert len(mixtures) == 38 and all(
        math.isclose(sum(row.weight for row in mixture), 1)
        for mixture in mixtures.values()
    )
    assert {row.weight for row in mixtures["blank-0"] + mixtures["common-0"]} == {1 / 3}
    for file_name, _ in lines:
        dominant_topic = max(mixtures[file_name], key=lambda row: row.weight)
        assert dominant_topic.weight > 0.8
        assert dominant_topic.leading_words.count(file_name.split("-")[0]) == 5


@pytest.mark.parametrize(
    "name",
    ["host_clusters", "host_return_model", "hourly_traffic_forecast", "corpus_topics"],
)
def test_edge_case_rows_produce_non_null_finite_results(spark, odd_data, name):
    values = [
        value for row in QUERIES[name](spark, odd_data).collect() for value in row
    ]
    assert None not in values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )


def test_recovers_mixtures_of_overlapping_topics():
    rng, true_mixtures = random.Random(5), {}
    for doc_id in range(60):
        weight = [1.0, 1.0, 0.7, 0.5][doc_id % 4]
        true_mixtures[str(doc_id)] = [
            [weight, 1 - weight, 0][(topic - doc_id) % 3] for topic in range(3)
        ]
    # Each topic shares a third of its vocabulary with each of the other topics.
    lines = [
        (
            name,
            " ".join(
                f"w{(20 * topic + rng.randrange(30)) % 60}x{rng.randrange(12)}"
                for topic in sampled_topics
            ),
        )
        for name, mixture in true_mixtures.items()
        for sampled_topics in [rng.choices(range(3), mixture, k=300)]
    ]
    corpus_df = make_df(lines, "file_name string, line string")
    estimated_mixtures = defaultdict(dict)
    for row in topics.corpus_topics(corpus_df, n_topics=3).collect():
        estimated_mixtures[row.file_name][row.topic] = row.weight
    errors = [
        sum(
            abs(estimated_mixtures[name][topic] - weight)
            for name, mixture in true_mixtures.items()
            for topic, weight in zip(topic_order, mixture)
        )
        / 180
        for topic_order in permutations(range(3))
    ]
    assert min(errors) < 0.07
    with pytest.raises(RuntimeError, match="not converged"):
        topics.corpus_topics(corpus_df, n_topics=3, max_iterations=2)


def test_files_with_distinct_terms_get_separate_topics():
    names = ("sea", "farm", "city")
    corpus_df = make_df(
        [(name, f"the {name} {name} {name}s") for name in names],
        "file_name string, line string",
    )
    dominant_topics_df = topics.corpus_topics(
        corpus_df, n_topics=3, n_leading_words=2
    ).where("weight > 0.8")
    assert_same_rows(
        dominant_topics_df.select("file_name", "leading_words"),
        [(name, f"{name} {name}s") for name in names],
    )


def test_large_corpus_path_yields_same_topics_without_per_word_vectors(
    configure, monkeypatch, written_snapshots
):
    rng = random.Random(7)
    lines = [
        (
            f"{doc_id}",
            " ".join(
                [
                    *[f"s{doc_id % 3}x{rng.randrange(4)}" for _ in range(60)],
                    *unique_words,
                    *unique_words[:doc_id],
                ]
            ),
        )
        for doc_id in range(9)
        for unique_words in [[f"own{doc_id}x{i}" for i in range(40)]]
    ]
    corpus_df = make_df(lines, "file_name string, line string")
    captured_points = []

    def fake_with_cluster(points_df, *_):
        captured_points.append([row.point for row in sorted(points_df.collect())])
        return points_df.selectExpr("file_name", "int(file_name) % 3 AS cluster")

    monkeypatch.setattr(topics, "with_cluster", fake_with_cluster)
    baseline_rows = topics.corpus_topics(corpus_df, n_topics=3).collect()
    configure(HOT_KEY_ROWS_SETTING, 20)
    written_snapshots.clear()
    assert_same_rows(
        topics.corpus_topics(corpus_df, n_topics=3),
        [tuple(row) for row in baseline_rows],
    )
    assert np.allclose(*captured_points)
    assert (
        max(
            snapshot.count
            for snapshot in written_snapshots
            if "likelihood" in snapshot.metrics
        )
        <= 9 + 12 + 2 * 9
    )


def test_k_means_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        with_cluster(
            spark.range(200).selectExpr("array(double(id * id)) AS point"),
            3,
            seed=1,
            max_iterations=1,
        )
