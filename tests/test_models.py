import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import rows_of
from tests.inputs import make_document, player, squad, write_inputs
from touchline.models.anomalies import feed_anomaly_scores
from touchline.models.club_styles import club_style_clusters
from touchline.models.forecasts import final_points_forecast, scorer_goals_forecast
from touchline.models.k_means import fit_k_means
from touchline.models.linear import fit_linear, fit_logistic
from touchline.models.manager_risk import manager_change_risk


def table(df):
    return df.toArrow().to_pandas()


def rmse(predicted, actual) -> float:
    return np.sqrt(((predicted - actual) ** 2).mean())


def test_points_forecast_beats_linear_extrapolation(spark, sample_root):
    pdf = table(final_points_forecast(spark, sample_root("sf0.01")).where("held_out"))
    baseline = pdf.points * pdf.final_games / pdf.games_played
    assert len(pdf) >= 300
    assert rmse(pdf.predicted_points, pdf.final_points) <= 0.85 * rmse(
        baseline, pdf.final_points
    )


def test_goals_forecast_beats_linear_extrapolation(spark, sample_root):
    pdf = table(scorer_goals_forecast(spark, sample_root("sf0.01")).where("held_out"))
    baseline = pdf.goals * pdf.final_matchday / pdf.matchday
    assert len(pdf) >= 300
    assert rmse(pdf.predicted_goals, pdf.final_goals) <= 0.8 * rmse(
        baseline, pdf.final_goals
    )


def test_manager_risk_meets_minimum_holdout_auc(spark, sample_root):
    pdf = table(manager_change_risk(spark, sample_root("sf0.01")))
    assert pdf.risk.between(0, 1).all()
    holdout = pdf[pdf.held_out]
    positives, negatives = (
        holdout.risk[holdout.changed == label].to_numpy() for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.6


@pytest.mark.parametrize(
    "job",
    [
        final_points_forecast,
        scorer_goals_forecast,
        manager_change_risk,
        club_style_clusters,
    ],
)
def test_models_are_finite_and_do_not_depend_on_partitioning(
    spark, awkward_root, settings, job
):
    expected = rows_of(job(spark, awkward_root))
    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert rows_of(job(spark, awkward_root)) == expected
    assert np.isfinite([row[-1] for row in expected]).all()


def test_fitting_handles_empty_and_constant_training_data(frame):
    df = frame("x double", [(1.0,), (1.0,)])
    x = col("x")
    assert fit_linear(df.limit(0), x, [x]) is None
    constant_fit = fit_linear(df, lit(3), [x])
    single_class_fit, empty_fit = (
        fit_logistic(train_df, x > 0, [x]) for train_df in (df, df.limit(0))
    )
    assert tuple(df.select(constant_fit, single_class_fit, empty_fit).first()) == (
        3,
        0.75,
        0.5,
    )


def test_style_cluster_inertia_is_close_to_best_reference_k_means_run(
    spark, sample_root
):
    pdf = table(club_style_clusters(spark, sample_root("sf0.01")))
    points = pdf[["scored_per_game", "conceded_per_game"]].to_numpy()
    rng = np.random.default_rng(0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels) -> float:
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_lloyd():
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    assert set(pdf["style"]) == set(range(5))
    assert compute_inertia(pdf["style"].to_numpy()) <= 1.05 * min(
        compute_inertia(run_lloyd()) for _ in range(40)
    )


@pytest.mark.parametrize(
    "places",
    [[2], [1, 2, 3], [1, 1.0001, 1.0002, 1.0003, 1e12], [1, 1.001, 1.002, 2, 3, 1e6]],
)
def test_every_cluster_is_used_if_there_are_enough_distinct_points(frame, places):
    points_df = frame("x double, y double", [(float(x), 0.0) for x in places] * 3)
    assignments = rows_of(
        points_df.select("x", fit_k_means(points_df, ["x", "y"], 5)).distinct()
    )
    assert len(assignments) == len(places)
    assert {cluster for _, cluster in assignments} == set(range(min(5, len(places))))


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    def make_squad_document(doc_id: int, players: list[dict], **envelope) -> dict:
        return make_document(
            doc_id, 10 * (doc_id % 4 + 1), teams=[squad(1, *players)], **envelope
        )

    full_squad = [player(number) for number in range(24)]
    normal_docs = [
        make_squad_document(number, full_squad[: 20 + number % 5])
        for number in range(30)
    ]
    small_league_docs = [
        make_squad_document(number, full_squad[:2], competition_id=2)
        for number in range(40, 46)
    ]
    anomalies = {
        "size": make_squad_document(100, full_squad[:2]),
        "missing_ids": make_squad_document(101, full_squad[:12] + [player(None)] * 10),
        "repeated_ids": make_squad_document(102, full_squad[:11] * 2),
        "loads_missed": make_squad_document(103, full_squad, fetched=5),
        "missing_names": make_squad_document(
            104, [player(number, " ") for number in range(22)]
        ),
    }
    root = write_inputs(
        tmp_path,
        raw_player_details=[*normal_docs * 2, *small_league_docs, *anomalies.values()],
    )
    scores_df = feed_anomaly_scores(spark, root)
    assert scores_df.count() == 41
    flagged = dict(rows_of(scores_df.where("suspicious"), "doc_id", "reason"))
    assert flagged == {row["doc_id"]: reason for reason, row in anomalies.items()}


def test_logistic_fit_raises_if_not_converged(spark):
    df = spark.range(100).selectExpr("id AS x", "id % 7 + id / 20 > 5 AS y")
    with pytest.raises(RuntimeError, match="converge"):
        fit_logistic(df, df.y, [df.x], max_iterations=1)
