"""Test that blockwise correlation matches pandas and uses constant memory per task."""

from __future__ import annotations

import tracemalloc
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerhound.operators import correlation


def test_peak_memory_and_output_size_do_not_grow_with_partition_size():
    columns = np.random.default_rng(0).normal(size=(8, 10_000))
    batch = pa.record_batch(dict(zip("abcdefgh", columns)))

    def profile_partition(num_batches: int) -> tuple[int, int]:
        tracemalloc.start()
        try:
            row_count = sum(
                map(
                    len,
                    correlation._compute_partition_moments(repeat(batch, num_batches)),
                )
            )
            return row_count, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (small_row_count, small_peak), (large_row_count, large_peak) = profile_partition(
        2
    ), profile_partition(50)
    assert large_peak < 1.5 * small_peak
    assert small_row_count == large_row_count == 8 * 8


def test_blockwise_correlation_matches_pandas_with_missing_values_and_offsets(spark):
    rng = np.random.default_rng(0)
    row_index = np.arange(35_000)
    noise = rng.normal(size=len(row_index))
    input_pdf = pd.DataFrame(
        {
            "drifting": 1e9 + row_index / 10_000 + noise,
            "late": np.where(
                row_index > 21_000, noise + rng.normal(size=len(row_index)), np.nan
            ),
            "early": np.where(row_index < 9_000, noise**3, np.nan),
            "stepped": row_index // 10_000 * 1.0,
            "constant": 0.1,
        }
    )
    columns = list(input_pdf)
    df = spark.createDataFrame(pa.Table.from_pandas(input_pdf)).coalesce(1)
    actual_pdf = correlation.correlation_matrix(df, columns).toPandas()
    matrix = actual_pdf.pivot(index="col_a", columns="col_b", values="corr").loc[
        columns, columns
    ]
    np.testing.assert_allclose(matrix, input_pdf.corr(), atol=1e-6)
