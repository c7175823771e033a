"""Principal components match NumPy's and can replace DCT coefficients as the features of a mixture model."""

import numpy as np
import pyarrow as pa
import pytest
from tests.support import assert_same_rows, collect_rows
from topicmill.functions.arrays import from_matrix
from topicmill.jobs import vectors as jobs
from topicmill.models import projection
from topicmill.models.points import DenseLayout


def fit_projection(spark, matrix):
    df = spark.createDataFrame(pa.table({"v": from_matrix(matrix)})).repartition(3)
    return projection.fit(df, DenseLayout("v", matrix.shape[1]), 2)


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 2.0**40), (2.0**1000, 0), (2.0**-900, 0)]
)
def test_pca_is_invariant_to_offsets_and_extreme_scales(spark, scale, offset):
    matrix = np.random.default_rng(0).integers(-9, 9, (200, 4)) * [1.0, 2, 3, 4]
    baseline = fit_projection(spark, matrix)
    transformed = fit_projection(spark, matrix * scale + offset)
    np.testing.assert_allclose(transformed.components, baseline.components, atol=1e-12)
    np.testing.assert_allclose(transformed.shares, baseline.shares, atol=1e-12)


def test_identical_vectors_have_no_components(spark):
    assert fit_projection(spark, np.full((5, 3), 0.1)).components.shape == (0, 3)


def test_mixture_fits_and_scores_on_principal_components(spark, awkward, output):
    source = awkward.location("feature_vectors")
    one_step_rows = collect_rows(
        jobs.fit_mixture(spark, source, output, 2, 3, principal=True).drop(
            "probabilities"
        )
    )
    assert_same_rows(
        collect_rows(
            jobs.score_memberships(spark, source, output, output).drop("probabilities")
        ),
        one_step_rows,
    )
    jobs.fit_projection(spark, source, output, 3)
    jobs.project_vectors(spark, source, output, output)
    two_step_df = jobs.fit_mixture(
        spark, f"{output}/reduced_vectors", f"{output}/second", 2, 3, length=3
    )
    assert_same_rows(
        collect_rows(two_step_df.drop("probabilities")), one_step_rows, tolerance=1e-5
    )
