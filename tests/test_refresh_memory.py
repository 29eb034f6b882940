import numpy as np
import pyarrow as pa

from quillprint.functions.sparse import dense_to_arrow
from quillprint.models.linear import LinearModel
from quillprint.plans.jobs import model_refresh_job


def test_from_table_sorts_classes_by_author(spark):
    weights = np.arange(12.0).reshape(3, 4)
    columns = {
        "author": [9, -1, 4],
        "intercept": [0.1, 0.2, 0.3],
        "weights": dense_to_arrow(weights),
    }
    model = LinearModel.from_table(
        spark.createDataFrame(pa.table(columns)).repartition(2)
    )

    assert model.classes.authors == (-1, 4, 9) and model.intercepts.tolist() == [
        0.2,
        0.3,
        0.1,
    ]
    np.testing.assert_array_equal(model.weights, weights[[1, 2, 0]].T)
