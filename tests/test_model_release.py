from quillprint.models.features import WORD_COUNTS
from quillprint.models.holdout import cross_validate
from quillprint.models.regression import LogisticRegression
from tests.helpers import (
    assert_same_rows,
    make_corpus,
    make_synthetic_passages,
    make_noisy_counts,
    make_vectors,
)

SINGLE_ITERATION_ESTIMATOR = LogisticRegression(penalty=1.0, max_iterations=1)


def test_cross_validation_releases_models_after_scoring(spark, live_matrices):
    corpus = make_corpus(spark, make_synthetic_passages(40))
    assert (
        cross_validate(
            corpus, WORD_COUNTS, {"brief": SINGLE_ITERATION_ESTIMATOR}, n_folds=2
        ).count()
        == 2
    )
    assert not live_matrices


def test_model_remains_usable_after_release(spark):
    vectors = make_vectors(spark, *make_noisy_counts(30, 5, [1, 2]))
    model = SINGLE_ITERATION_ESTIMATOR.fit(vectors, 5)
    predictions = model.predict(vectors).collect()
    model_rows = model.table.collect()
    model.release()
    assert_same_rows(model.predict(vectors).collect(), predictions)
    assert_same_rows(model.table.collect(), model_rows)
