"""Test the embedding jobs against dense NumPy reference computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from sitemill.catalog import JOBS
from sitemill.operators import matrices
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from sitemill.vectors import index as index_module
from sitemill.vectors.components import Components
from sitemill.vectors.index import TopKBuffer, VectorIndex
from sitemill.vectors.live_index import LiveVectorIndex
from sitemill.vectors.usable import Vectors
from tests.comparison import assert_rows, run_sql
from tests.faults import fail_before_commit
from tests.plans import UNSCALABLE_OPERATORS, executed_plans
from tests.tables import make_df, count_rows_on_disk, write_tables

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [float("nan"), 1.0, 1.0],
    [float("-inf"), 1.0, 1.0],
]


def write_vectors(folder, vectors):
    return write_tables(folder, embeddings=list(enumerate(vectors)))


def load_sample_vectors(data_dir):
    ids, vectors = zip(
        *run_sql("SELECT vec_id, embedding FROM embeddings ORDER BY 1", data_dir)[1]
    )
    return np.array(ids), np.array(vectors)


def validate_and_compute_recall(neighbours_df, ids, vectors):
    """Validate the shape and cosine similarities of a k-NN result and return its recall@k."""
    vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    k = min(10, len(ids) - 1)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    columns = neighbours_df.orderBy("vec_id", "place").toArrow().columns
    query_ids, ranks, neighbour_ids, similarities = (
        column.to_numpy().reshape(len(ids), k) for column in columns
    )
    assert (query_ids.T == ids).all() and (ranks == np.arange(1, k + 1)).all()
    assert (np.diff(np.sort(neighbour_ids)) > 0).all() and (
        np.diff(similarities) <= 0
    ).all()
    np.testing.assert_allclose(
        similarities,
        np.take_along_axis(cosines, np.searchsorted(ids, neighbour_ids), 1),
        atol=1e-9,
    )
    return (similarities >= np.sort(cosines)[:, [-k]] - 1e-6).mean()


def as_vectors(spark, vectors_by_id):
    df = make_df(
        spark, "vec_id bigint, vector array<float>", list(vectors_by_id.items())
    )
    return Vectors(
        df, max(map(len, vectors_by_id.values()), default=0), len(vectors_by_id)
    )


def assert_index_contains_exactly(snapshot, vectors_by_id):
    """Assert that search is exact when it probes every inverted list and the shortlist fits all vectors."""
    neighbours_df = snapshot.search(
        snapshot.vectors, probes=len(vectors_by_id), shortlist=len(vectors_by_id)
    )
    assert (
        validate_and_compute_recall(
            neighbours_df,
            np.array(sorted(vectors_by_id)),
            [vectors_by_id[i] for i in sorted(vectors_by_id)],
        )
        == 1
    )


def check_components(components, variance_ratios, vectors):
    centred = vectors - vectors.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred)[::-1]
    np.testing.assert_allclose(
        components @ components.T, np.eye(min(10, vectors.shape[1])), atol=1e-9
    )
    for actual in (
        variance_ratios,
        ((centred @ components.T) ** 2).sum(axis=0) / variances.sum(),
    ):
        np.testing.assert_allclose(
            actual, variances[:10] / variances.sum(), rtol=1e-5, atol=1e-12
        )


def test_usable_vectors_are_valid_and_have_most_common_dimension(spark, tmp_path):
    vectors = [
        [1.0],
        [2.0],
        [0.0, 1.0],
        [1e-45, 3e38],
        [1.0, 2.0, 3.0],
        *INVALID_VECTORS,
    ]
    valid_vectors = Vectors.usable(
        read_table(spark, write_vectors(tmp_path, vectors), "embeddings")
    )
    assert (valid_vectors.length, valid_vectors.count) == (2, 2)
    assert_rows(valid_vectors.rows.select("vec_id"), [(2,), (3,)])


def test_neighbour_search_achieves_reported_recall(spark, large_data, output):
    with executed_plans(spark) as plans:
        recall = validate_and_compute_recall(
            JOBS["embedding_neighbours"](spark, large_data, output),
            *load_sample_vectors(large_data),
        )
    report = StoredTable(spark, f"{output}/recall").read().first()
    assert recall >= 0.93 and report.recall == pytest.approx(recall, abs=0.02)
    assert not any(map(UNSCALABLE_OPERATORS.search, plans))


def test_clusters_with_many_exact_and_near_duplicates_need_few_probes(
    spark, configure, monkeypatch, tmp_path, output
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        }
    )
    monkeypatch.setattr(index_module, "_NUMBERS_PER_BLOCK", 16 * 100)
    rng = np.random.default_rng(31)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=4_000)] + rng.normal(
        0, 0.2, (4_000, 16)
    )
    vectors[:1_300], vectors[1_300:1_700] = vectors[0], vectors[-1] + rng.normal(
        0, 0.01, (400, 16)
    )
    neighbours_df = JOBS["embedding_neighbours"](
        spark, write_vectors(tmp_path, vectors.tolist()), output
    )
    assert validate_and_compute_recall(neighbours_df, np.arange(4_000), vectors) >= 0.93
    assert StoredTable(spark, f"{output}/recall").read().first().probes <= 20
    indexed_count = (
        spark.read.parquet(f"{output}/index/000001/lists")
        .agg(F.sum(length("ids") / 8))
        .first()[0]
    )
    assert indexed_count == 4_000 - 1_300 + 11


@pytest.mark.parametrize(
    "vectors",
    [[[1.0], [-2.0]], [[1.0, 2.0]] * 14, [[1e-40, 0.0], [3e38, 3e38], [0.0, -1.0]]],
)
def test_full_recall_for_few_identical_or_extreme_vectors(spark, tmp_path, vectors):
    neighbours_df = JOBS["embedding_neighbours"](
        spark, write_vectors(tmp_path, vectors + INVALID_VECTORS)
    )
    assert (
        validate_and_compute_recall(neighbours_df, np.arange(len(vectors)), vectors)
        == 1
    )


def test_top_k_buffer_prunes_candidates_and_keeps_highest_scores(monkeypatch):
    scores = np.random.default_rng(32).random((50, 20_000), np.float32)
    np.fill_diagonal(scores, 2)
    input_sizes, argpartition = [], np.argpartition

    def argpartition_spy(values, *args, **kwargs):
        input_sizes.append(values.size)
        return argpartition(values, *args, **kwargs)

    monkeypatch.setattr(np, "argpartition", argpartition_spy)
    top_k = TopKBuffer(np.arange(50), 10)
    for ids in np.split(np.arange(20_000), [5, 12, *range(100, 20_000, 100)]):
        top_k.offer(np.arange(50), ids, scores[:, ids])
    assert sum(input_sizes) < scores.size / 10
    ids, top_scores = top_k.result()
    assert (np.take_along_axis(scores, ids, 1) == top_scores).all()
    assert (np.sort(top_scores) == np.sort(scores)[:, -11:-1]).all()


def test_persisted_index_serves_new_queries(spark, tmp_path, output):
    assert JOBS["embedding_neighbours"](
        spark, write_vectors(tmp_path, [[3.0, 4.0]]), output
    ).isEmpty()
    queries_df = make_df(
        spark, "vec_id bigint, vector array<float>", [(7, [1.0, 0.0]), (0, [3.0, 4.0])]
    )
    assert_rows(
        VectorIndex(spark, f"{output}/index").search(queries_df, probes=1, shortlist=1),
        [(7, 1, 0, 0.6)],
    )


def test_refresh_writes_only_changes_and_indexes_remaining_duplicates(spark, output):
    rng = np.random.default_rng(33)
    before = dict(enumerate([[1.0] * 6] * 40 + rng.normal(size=(260, 6)).tolist()))
    index = LiveVectorIndex(spark, output).refresh(as_vectors(spark, before))
    initial_snapshot = index.snapshot()
    entries_df = StoredTable(spark, f"{output}/entries").read().select("vec_id", "cell")
    cell_by_id = dict(entries_df.collect())
    emptied_cell = next(cell for cell in cell_by_id.values() if cell != cell_by_id[0])
    after = {
        i: vector
        for i, vector in before.items()
        if i >= 15 and cell_by_id[i] != emptied_cell
    }
    upserts = dict(zip([20, 21, 1_000, 1_001], rng.normal(1, 0.01, (4, 6)).tolist()))
    expected_row_count = 300 + (300 - len(after)) + len(upserts)
    after |= upserts
    for _ in range(2):
        index.refresh(as_vectors(spark, after))
        assert count_rows_on_disk(f"{output}/entries") == expected_row_count
    assert_index_contains_exactly(index.snapshot(), after)
    assert (
        StoredTable(spark, f"{output}/lists")
        .read()
        .filter(col("cell") == emptied_cell)
        .isEmpty()
    )
    assert_rows(
        index.report().groupBy("refresh_no").sum("vectors"),
        [(1, len(after) - 4), (2, 4)],
    )
    assert initial_snapshot.vectors.count() == 300


def test_failed_refresh_leaves_index_searchable_and_resumes_with_new_input(
    spark, output
):
    vectors = np.random.default_rng(34).normal(size=(120, 5)).tolist()
    first, second, third = (
        {i: vectors[i] for i in range(start, start + 100)} for start in (0, 3, 4)
    )
    index = LiveVectorIndex(spark, output).refresh(as_vectors(spark, first))
    with fail_before_commit("lists"):
        index.refresh(as_vectors(spark, second))
    with fail_before_commit("entries"):
        index.refresh(as_vectors(spark, {**second, 119: vectors[119]}))
    assert_index_contains_exactly(index.snapshot(), second)
    index.refresh(as_vectors(spark, third))
    inverted_lists = StoredTable(spark, f"{output}/lists").read().collect()
    assert sorted(
        np.frombuffer(b"".join(row.ids for row in inverted_lists), "<i8")
    ) == sorted(third)


def test_refresh_job_rejects_dimension_mismatch_and_clears_index_on_empty_input(
    spark, tmp_path, empty_data, output
):
    refresh_job = JOBS["embedding_index_refresh"]
    data_dir = write_vectors(
        tmp_path / "plane", [[3.0, 0.0], [0.0, 2.0], *INVALID_VECTORS]
    )
    assert_rows(refresh_job(spark, data_dir, output), [(0, 1, 2, 0.5)])
    with pytest.raises(ValueError, match="of 2 numbers"):
        refresh_job(spark, write_vectors(tmp_path / "line", [[1.0]]), output)
    assert refresh_job(spark, empty_data, output).isEmpty()


def test_pca_projection_matches_saved_components(spark, sample_data, output):
    ids, vectors = load_sample_vectors(sample_data)
    projected_df = JOBS["embedding_principal_components"](spark, sample_data, output)
    model = Components.load(spark, f"{output}/model")
    check_components(model.directions, model.shares, vectors)
    coordinates = (vectors - vectors.mean(axis=0)) @ model.directions.T
    assert_rows(
        projected_df,
        [
            (int(ids[i]), j + 1, x, model.shares[j])
            for (i, j), x in np.ndenumerate(coordinates)
        ],
    )


@pytest.mark.parametrize("longest_direct, decay", [(1_024, 0.5), (50, 0.5), (50, 1)])
def test_pca_is_stable_with_large_mean_and_deep_tree_aggregation(
    spark, monkeypatch, longest_direct, decay
):
    monkeypatch.setattr(matrices, "_FAN_IN", 2)
    vectors = (
        np.random.default_rng(32)
        .normal(1_000, decay ** np.arange(120), (400, 120))
        .astype(np.float32)
    )
    embeddings_df = make_df(
        spark,
        "vec_id bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )
    model = Components.fit(
        Vectors.usable(embeddings_df.repartition(5)), longest_direct=longest_direct
    )
    check_components(model.directions, model.shares, vectors.astype(float))


@pytest.mark.parametrize(
    "vectors, expected",
    [
        (
            [[1.0, 1.0], [7.0, 9.0]],
            [(0, 1, -5.0, 1.0), (1, 1, 5.0, 1.0), (0, 2, 0.0, 0.0), (1, 2, 0.0, 0.0)],
        ),
        ([[0.1, 0.7]] * 3, []),
    ],
)
def test_pca_handles_two_vectors_and_identical_vectors(
    spark, tmp_path, vectors, expected
):
    assert_rows(
        JOBS["embedding_principal_components"](
            spark, write_vectors(tmp_path, vectors + INVALID_VECTORS)
        ),
        expected,
    )


def test_variance_spectrum_combines_latest_version_of_each_batch(
    spark, tmp_path, output
):
    rng = np.random.default_rng(35)
    spectrum_job = JOBS["embedding_variance_spectrum"]
    latest_batches = {}
    for i, (name, size) in enumerate(
        [("monday", 200), ("tuesday", 3), ("monday", 150)]
    ):
        latest_batches[name] = rng.normal(
            1_000 + i, 0.7 ** np.arange(12), (size, 12)
        ).astype(np.float32)
        data_dir = write_vectors(
            tmp_path / str(i), latest_batches[name].tolist() + INVALID_VECTORS
        )
        spectrum_df = spectrum_job(spark, data_dir, output, delivery=name)
    vectors = np.vstack(list(latest_batches.values())).astype(float)
    variances = np.linalg.eigvalsh(np.cov(vectors.T))[::-1]
    variance_ratios = variances / variances.sum()
    assert_rows(
        spectrum_df,
        zip(range(1, 13), variances, variance_ratios, variance_ratios.cumsum()),
    )
    model = Components.load(spark, f"{output}/model")
    check_components(model.directions, model.shares, vectors)
    np.testing.assert_allclose(model.mean, vectors.mean(axis=0))

    with pytest.raises(ValueError, match="don't mix"):
        spectrum_job(
            spark, write_vectors(tmp_path / "short", [[1.0]]), output, delivery="friday"
        )
    assert_rows(
        spectrum_job(
            spark,
            write_vectors(tmp_path / "none", INVALID_VECTORS),
            output,
            delivery="monday",
        ),
        spectrum_df,
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        (
            [[1.0, 1.0, 1.0], [7.0, 9.0, 1.0]],
            [(1, 50.0, 1.0, 1.0), (2, 0.0, 0.0, 1.0), (3, 0.0, 0.0, 1.0)],
        ),
        ([[0.1, 0.7]] * 300, []),
        ([[0.1, 0.7]], []),
    ],
)
def test_variance_spectrum_handles_two_vectors_and_identical_vectors(
    spark, tmp_path, vectors, expected
):
    assert_rows(
        JOBS["embedding_variance_spectrum"](spark, write_vectors(tmp_path, vectors)),
        expected,
    )
