import numpy as np
import pytest
from pyspark import SparkContext

from quillprint.models.clustering import cluster_points


def collect_coordinates(df, passage_ids: list[int]) -> np.ndarray:
    coordinates_by_id = {row.passage_id: row[2:] for row in df.collect()}
    return np.array([coordinates_by_id[passage_id] for passage_id in passage_ids])


def assert_nearly_optimal(points: np.ndarray, matrix: np.ndarray) -> None:
    gram = points.T @ points
    captured_energy = np.diag(gram)
    top_eigenvalues = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][
        : len(captured_energy)
    ]
    np.testing.assert_allclose(
        gram, np.diag(captured_energy), atol=1e-7 * captured_energy[0]
    )
    assert np.all(np.diff(captured_energy) <= 0)
    energy_ratios = np.cumsum(captured_energy) / np.cumsum(top_eigenvalues)
    assert np.all((energy_ratios > 0.99) & (energy_ratios < 1 + 1e-9))


def test_clusters_do_not_depend_on_the_number_of_cores(spark, monkeypatch):
    monkeypatch.setattr("quillprint.runtime.parallel._MIN_TASK_MULTIPLICATIONS", 1_000)
    points = spark.range(300).selectExpr(
        "id", "array(sin(id * id), cos(id * 7)) AS features"
    )
    assignments = []
    for n_cores in (2, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        clustered = cluster_points(points.repartition(n_cores), "id", n_clusters=6)
        assignments.append(dict(clustered.select("id", "cluster").collect()))
    assert assignments[0] == assignments[1]
