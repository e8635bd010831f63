"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from ledgerhound.functions.values import create_literal_df, quote_identifier, sql_double


def _edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return [*(low + index * width for index in range(n_bins)), float(high)]


def _bin_search_sql(
    value_sql: str, edges: Sequence[float], first: int, last: int
) -> str:
    """Build a SQL binary search over the reported edges; dividing by width can be off by one."""
    if first == last:
        return str(first)
    middle = (first + last + 1) // 2
    lower_sql = _bin_search_sql(value_sql, edges, first, middle - 1)
    upper_sql = _bin_search_sql(value_sql, edges, middle, last)
    return f"if({value_sql} < {sql_double(edges[middle])}, {lower_sql}, {upper_sql})"


def compute_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute histograms in two table scans, given ``bins`` as ``{column: number of bins}``.

    Bins span the minimum to the maximum, or the value plus or minus 0.5 for a constant column.
    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are kept.
    """
    if any(n_bins < 1 for n_bins in bins.values()):
        raise ValueError("A histogram needs at least one bin")
    ranges = df.agg(*(array(F.min(name), F.max(name)) for name in bins)).first()
    edges = {
        name: _edges(low, high, bins[name])
        for name, (low, high) in zip(bins, ranges)
        if low is not None
    }
    bin_rows = [
        {"col_name": name, "bin": index, "lo": low, "hi": high}
        for name in edges
        for index, (low, high) in enumerate(pairwise(edges[name]))
    ]
    all_bins_df = create_literal_df(
        df.sparkSession, bin_rows, "col_name string, bin int, lo double, hi double"
    )
    if not edges:
        return all_bins_df.withColumn("n", lit(0).cast("long"))

    bin_exprs = [
        when(
            col(name).isNotNull(),
            struct(
                lit(name).alias("col_name"),
                expr(
                    _bin_search_sql(
                        quote_identifier(name), edges[name], 0, bins[name] - 1
                    )
                ).alias("bin"),
            ),
        )
        for name in edges
    ]
    counts_df = df.select(inline(array(*bin_exprs))).groupBy("col_name", "bin").count()
    return all_bins_df.join(counts_df, ["col_name", "bin"], "left").select(
        *all_bins_df.columns, coalesce("count", lit(0)).alias("n")
    )
