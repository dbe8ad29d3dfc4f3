"""Tests for scaling, k-means, silhouette scores, PCA and nearest neighbours on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import assert_same_table
from tillcast.operators.cluster_quality import (
    inertia,
    compute_silhouettes,
    compute_bootstrap_stability,
)
from tillcast.operators.execution import materialize
from tillcast.operators.feature_table import Scaler
from tillcast.operators.kmeans import (
    Search,
    assign_clusters,
    fit_kmeans,
    refine_centres,
)
from tillcast.operators.named_centroids import refine_groups
from tillcast.operators.neighbours import nearest_neighbours
from tillcast.operators.principal_components import fit_components
from tillcast.operators.segment_model import SegmentModel


def make_points_df(spark, vectors, **columns):
    vectors = np.array(vectors, dtype=float).reshape(len(vectors), -1)
    table = pa.table({"id": range(len(vectors)), "vector": list(vectors), **columns})
    return spark.createDataFrame(table)


def column(df, name: str) -> list:
    return df.select("id", name).toArrow().sort_by("id")[name].to_pylist()


def make_blobs(n_per_cluster: int, spread: float = 0.5) -> np.ndarray:
    centres = np.array([[-6, 0, 1], [6, 1, 0], [0, 8, -1]])
    return np.random.default_rng(4).normal(np.tile(centres, (n_per_cluster, 1)), spread)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    rows = [(1, 5.0, 0.3), (2, 5.0, 0.1 + 0.2), (3, 5.0, 0.3)]
    df = spark.createDataFrame(rows, "id long, `a.b` double, noise double")
    scaled = column(Scaler.fit(df, df.columns).transform(df), "vector")
    np.testing.assert_allclose(
        scaled, [[-1.224745, 0, 0], [0, 0, 0], [1.224745, 0, 0]], atol=1e-6
    )


def test_kmeans_recovers_clusters_and_orders_labels_by_min_id(spark):
    df = make_points_df(spark, make_blobs(40))
    assert (
        column(assign_clusters(df, fit_kmeans(df, ["id"], [3])[3]), "cluster")
        == [0, 1, 2] * 40
    )


def test_kmeans_initialized_from_sample_converges_on_full_data(spark):
    rng = np.random.default_rng(5)
    vectors = rng.lognormal(size=(6000, 3))
    vectors[17], vectors[2000:4000] = 400, vectors[3]
    vectors = brute_force.standardize(vectors)
    df = materialize(make_points_df(spark, vectors).repartition(5))
    for k, clustering in fit_kmeans(
        df, ["id"], [2, 5], Search(oversampling=30)
    ).items():
        labelled_df = assign_clusters(df, clustering)
        distances = brute_force.assert_good_clustering(
            vectors, column(labelled_df, "cluster"), k, 10
        )
        np.testing.assert_allclose(
            column(labelled_df, "distance"), distances, atol=1e-9
        )
        assert (clustering.inertia, clustering.sizes.sum()) == pytest.approx(
            (distances @ distances, 6000)
        )


@pytest.mark.parametrize("n_vectors", [8, 80, 800, 12_000])
def test_kmeans_inertia_is_near_optimal_across_input_sizes(spark, n_vectors):
    vectors = brute_force.standardize(
        np.random.default_rng(7).lognormal(size=(n_vectors, 5))
    )
    for k, clustering in fit_kmeans(
        make_points_df(spark, vectors), ["id"], [2, 4, 7]
    ).items():
        n_starts = 100 if n_vectors < 1000 else 8
        assert clustering.inertia <= 1.05 * brute_force.lowest_inertia(
            vectors, k, n_starts
        )
        assert clustering.sizes.sum() == n_vectors


def test_refine_centres_logs_non_convergence(spark, caplog):
    refine_centres(
        make_points_df(spark, range(50)), np.array([[0.0], [1.0]]), max_iterations=2
    )
    assert "still moving after 2 passes" in caplog.text


def test_refine_groups_matches_for_distributed_and_in_memory_centroids(spark):
    names = [None if i % 4 == 0 else "edcba"[i % 5] for i in range(24)]
    df = make_points_df(spark, make_blobs(8), name=names)
    assert_same_table(refine_groups(df, block_rows=4), refine_groups(df))


def test_incremental_scaler_update_matches_full_refit(spark):
    def fit_scaler(*rows):
        df = spark.createDataFrame(rows, ["x", "settles", "new"][: len(rows[0])])
        return Scaler.fit(df, df.columns)

    unchanged = [(1.0, 0.3), (4.0, 0.3)]
    removed = (9.0, 7.1)
    added = [(2.0, 0.3, 5.0), (3.0, 0.3, 1.0)]
    actual = fit_scaler(*unchanged, removed).exchanged(
        fit_scaler(removed), fit_scaler(*added)
    )
    expected = fit_scaler(*[(*row, 0.0) for row in unchanged], *added)
    assert (actual.features, actual.n_rows, actual.deviations[1]) == (
        expected.features,
        4,
        0,
    )
    assert actual.means + actual.deviations == pytest.approx(
        expected.means + expected.deviations
    )


def test_kmeans_is_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_points_df(spark, np.random.default_rng(6).normal(size=(300, 4)))
    labels = []
    for n_partitions in (1, 40):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        search_config = Search(n_starts=2, oversampling=50)
        clustering = fit_kmeans(
            df.repartition(n_partitions), ["id"], [6], search_config
        )[6]
        labels.append(column(assign_clusters(df, clustering), "cluster"))
    assert labels[0] == labels[1]


@pytest.mark.parametrize(
    ("values", "labels"), [([3, 3, 1, 3, 1], [0, 0, 1, 0, 1]), ([0, 0], [0, 0])]
)
def test_cluster_count_is_capped_at_distinct_vector_count(spark, values, labels):
    df = make_points_df(spark, values)
    clustering = fit_kmeans(df, ["id"], [4])[4]
    assert column(assign_clusters(df, clustering), "cluster") == labels
    assert clustering.inertia == 0


def test_ties_go_to_first_centroid_and_empty_cluster_is_unchanged(spark):
    refined = refine_centres(
        make_points_df(spark, [-1, 0, 1]), np.array([[1.0], [-1.0], [50.0]])
    )
    assert refined.means.ravel().tolist() == [0.5, -1, 50]


def test_online_update_weights_centroids_by_decayed_size(spark):
    model = SegmentModel(
        Scaler(["x"], [0.0], [1.0]), np.array([[0.0], [100.0]]), np.array([4, 6])
    )
    updated = model.adapted_to(
        spark.createDataFrame([(9,), (11,)], "x long"), memory=0.5
    )
    assert (updated.centroids.tolist(), updated.sizes.tolist()) == (
        [[5], [100]],
        [4, 3],
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    model = SegmentModel(
        Scaler(["x"], [0.0], [1.0]), np.array([[0.0], [100.0]]), np.array([4, 6])
    )
    reseeded = model.revived_on(spark.createDataFrame([(1,), (-11,)], "x long"))
    assert (reseeded.centroids.tolist(), reseeded.sizes.tolist()) == (
        [[0], [-11]],
        [4, 1],
    )


def test_inertia_and_silhouette_in_one_dimension(spark):
    df = make_points_df(
        spark, [0, 1, 4, 6], side=list("aabb"), labels=[[0], [0], [1], [1]]
    )
    assert sorted(inertia(df, "side").collect()) == [("a", 2, 0.5), ("b", 2, 2.0)]
    assert np.mean(column(compute_silhouettes(df), "silhouette")) == pytest.approx(
        0.653734, abs=1e-6
    )


def test_silhouettes_match_brute_force_across_blocks_and_labellings(spark):
    vectors = make_blobs(50, spread=3)
    vectors[100:] = vectors[0]
    labels = [
        [i % 3, min(i, 1), None if i % 4 else i % 5, 0, None]
        for i in range(len(vectors))
    ]
    scores_pdf = compute_silhouettes(
        make_points_df(spark, vectors, labels=labels), block_rows=32
    ).toPandas()
    assert set(scores_pdf.labelling) == {0, 1, 2, 3}
    for labelling, group_pdf in scores_pdf.sort_values("id").groupby("labelling"):
        labelled_ids = [i for i, row in enumerate(labels) if row[labelling] is not None]
        assert group_pdf.id.tolist() == labelled_ids
        expected = brute_force.silhouette(
            vectors[labelled_ids], [labels[i][labelling] for i in labelled_ids]
        )
        np.testing.assert_allclose(group_pdf.silhouette, expected, atol=1e-10)


def test_silhouette_is_zero_for_identical_clusters(spark):
    df = make_points_df(spark, [[0.1, 7.3]] * 4, labels=[[0], [0], [1], [1]])
    assert {row[3:] for row in compute_silhouettes(df).collect()} == {(0, 0, 0)}


def test_sampled_silhouettes_approximate_exact_mean(spark):
    vectors = make_blobs(1000, spread=3)
    labels = [i % 3 for i in range(3000)]
    scores_pdf = compute_silhouettes(
        make_points_df(spark, vectors, labels=[[x] for x in labels]), 400
    ).toPandas()
    exact_scores = brute_force.silhouette(vectors, labels)
    assert 300 < len(scores_pdf) < 500
    np.testing.assert_allclose(
        scores_pdf.silhouette, exact_scores[scores_pdf.id], atol=1e-10
    )
    assert scores_pdf.silhouette.mean() == pytest.approx(exact_scores.mean(), abs=0.03)


def test_bootstrap_stability_distinguishes_real_from_arbitrary_clusters(spark):
    scores = {}
    angles = np.linspace(0, 2 * np.pi, 150, endpoint=False)
    for name, vectors in {
        "real": make_blobs(50),
        "ring": np.c_[np.sin(angles), np.cos(angles)],
    }.items():
        df = make_points_df(spark, vectors)
        labelled_df = assign_clusters(df, fit_kmeans(df, ["id"], [3])[3])
        scores[name] = compute_bootstrap_stability(
            labelled_df, ["id"], 3, n_resamples=12
        ).toPandas()
    assert len(scores["real"]) == 150 and set(scores["real"].n_resamples) == {12}
    assert (scores["real"][["member_stability", "cluster_stability"]] == 1).all(
        axis=None
    )
    assert scores["ring"].cluster_stability.max() < 0.8
    assert scores["ring"].member_stability.min() < 0.7


@pytest.mark.parametrize("n_partitions", [2, 40])
def test_pca_matches_numpy_svd(spark, n_partitions):
    vectors = brute_force.standardize(make_blobs(60, spread=2))
    df = materialize(make_points_df(spark, vectors).repartition(n_partitions))
    pca = fit_components(df, width=3)
    _, singular_values, components = np.linalg.svd(vectors)
    components = [c * np.sign(c[np.abs(c).argmax()]) for c in components[:2]]
    np.testing.assert_allclose(pca.loadings, components, atol=1e-10)
    np.testing.assert_allclose(
        pca.ratios, (singular_values**2 / np.sum(singular_values**2))[:2]
    )
    scores = column(df.select("id", *pca.scores()), "pca2")
    np.testing.assert_allclose(scores, vectors @ components[1], atol=1e-10)


def test_pca_handles_zero_variance_components(spark):
    rank_one_pca = fit_components(
        make_points_df(spark, [[0, -1, 1], [0, 1, -1]]), width=3
    )
    np.testing.assert_allclose(
        rank_one_pca.loadings, [[0, 0.5**0.5, -(0.5**0.5)], [0, 0, 0]], atol=1e-12
    )
    assert rank_one_pca.ratios == pytest.approx([1, 0])
    assert fit_components(make_points_df(spark, [[0, 0]]), width=2).ratios == [
        None,
        None,
    ]


def brute_force_neighbours(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = brute_force.pairwise_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    neighbour_ids = np.argsort(distances, kind="stable")[:, : min(5, len(vectors) - 1)]
    return neighbour_ids, np.take_along_axis(distances, neighbour_ids, axis=1)


_RANDOM = np.random.default_rng(8)


@pytest.mark.parametrize(
    "vectors",
    [
        pytest.param(_RANDOM.lognormal(sigma=2, size=(600, 5)), id="heavy tails"),
        pytest.param(_RANDOM.integers(0, 9, (500, 2)), id="grid of ties and copies"),
        pytest.param(
            np.vstack([np.ones((200, 3)), make_blobs(130)]), id="a third are copies"
        ),
        pytest.param(5 + _RANDOM.normal(0, 1e-9, (120, 3)), id="nearly equal"),
        pytest.param(np.zeros((9, 2)), id="all equal"),
        pytest.param(np.eye(3), id="fewer than wanted"),
        pytest.param(np.eye(1), id="alone"),
    ],
)
def test_nearest_neighbours_match_brute_force(spark, vectors):
    neighbours_df = nearest_neighbours(
        make_points_df(spark, vectors), "id", cell_rows=16, block_rows=24
    )
    neighbours_pdf = neighbours_df.toPandas().sort_values(["id", "peer_rank"])
    expected_ids, expected_distances = brute_force_neighbours(vectors)
    assert neighbours_pdf.peer_id.tolist() == expected_ids.ravel().tolist()
    assert neighbours_pdf.peer_rank.tolist() == list(
        range(1, expected_ids.shape[1] + 1)
    ) * len(expected_ids)
    np.testing.assert_allclose(
        neighbours_pdf.distance, expected_distances.ravel(), rtol=1e-12
    )


def test_slack_bounds_approximate_neighbour_distance_error(spark):
    vectors = np.random.default_rng(9).normal(size=(1500, 6))
    neighbours_df = nearest_neighbours(
        make_points_df(spark, vectors), "id", slack=0.5, cell_rows=32
    )
    neighbours_pdf = neighbours_df.toPandas().sort_values(["id", "peer_rank"])
    _, exact_distances = brute_force_neighbours(vectors)
    distances = neighbours_pdf.distance.to_numpy().reshape(exact_distances.shape)
    assert (distances <= 1.5 * exact_distances).all()
    assert np.mean(distances <= exact_distances[:, -1:] + 1e-12) > 0.97
    recomputed_distances = np.linalg.norm(
        vectors[neighbours_pdf.id] - vectors[neighbours_pdf.peer_id], axis=1
    )
    np.testing.assert_allclose(neighbours_pdf.distance, recomputed_distances)
