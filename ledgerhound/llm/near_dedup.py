"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash all shingles with a single hash function and keep the k smallest values per document. Exact
   duplicates are collapsed to one representative.
2. Build an inverted index over the sketches. In a large corpus nearly every short shingle is
   common, so posting lists are keyed by runs of consecutive sketch values instead of single values.
   A list's head is its most central document, and each document is paired with the heads it
   overlaps most.
3. Estimate each candidate pair's similarity from the sketch of its union and prune unlikely pairs.
4. Verify the remaining pairs with the exact Jaccard similarity of their full shingle sets.

A posting list is settled if all its documents end up in one connected component, as happens for a
large cluster of near duplicates. Unsettled lists produce a second round of candidates, only between
different components: short lists through a self-join, and long lists through exact prefix and
bitmap filters. Recall therefore does not depend on the choice of heads or on posting list size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerhound.llm import sketches
from ledgerhound.llm.components import find_connected_components
from ledgerhound.llm.expressions import text_or_empty, row_as_struct
from ledgerhound.llm.workers import map_batches
from ledgerhound.operators.joins import lookup_join, salted_join
from ledgerhound.sources.scratch import Materializer, materialize, workspace

MAX_RUN_LENGTH = 4
HEADS_PER_DOCUMENT = 2


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-7
    """Allowed false-negative rate of the index, or the estimate, for a pair at the threshold."""
    short_list: int = 8
    """Longer posting lists use prefix filtering. This affects performance, not the result."""

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact decimal fraction, so that 4/5 meets a threshold of 0.8."""
        return Fraction(str(self.threshold))

    @cached_property
    def runs(self) -> tuple[int, int]:
        """The longest usable run length, and the minimum number of runs similar documents share."""
        for length in range(MAX_RUN_LENGTH, 0, -1):
            if length * (1 - self.threshold) < 1 and (
                count := self.assured_runs(length)
            ):
                return length, count
        raise ValueError("The sketch is too small for this threshold")

    def assured_runs(self, length: int) -> int:
        """Return a lower bound on the shared runs in the union sketch of a similar pair.

        The bound fails with probability at most `miss_chance`.
        """
        # Rows: current streak of shared values, capped at length - 1. Columns: completed runs.
        state_probs = np.zeros((length, self.sketch_size + 1))
        state_probs[0, 0] = 1
        for _ in range(self.sketch_size):
            match_probs = self.threshold * state_probs
            state_probs = np.vstack(
                [(1 - self.threshold) * state_probs.sum(axis=0), match_probs[:-1]]
            )
            state_probs[-1, 1:] += match_probs[-1, :-1]
        return int(state_probs.sum(axis=0).cumsum().searchsorted(self.miss_chance))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster similar documents into connected components, labelled by their minimum ``doc_id``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than the shingle
    size forms a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept``, which is true for the document whose id labels the component.

    Texts are compared in full. Null texts and texts without words never match. Rows with a null id
    never match either, and are kept. Duplicate rows count as one document and get the same result;
    if an id has several texts, its matches are verified against the lexicographically smallest.
    Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketch_fn = partial(
        sketches.sketch_batches, similarity.shingle_words, similarity.sketch_size
    )
    schema = "doc_id long, n_shingles long, digest binary, sketch array<int>"
    doc_id = col("doc_id")
    is_eligible = doc_id.isNotNull() & (col("n_shingles") > 0)

    with workspace(docs.sparkSession) as store:
        sketched = store(map_batches(texts, sketch_fn, schema))
        by_digest = sketched.filter(is_eligible).groupBy("digest")
        digest_counts = by_digest.agg(
            F.min(doc_id).alias("first"), F.count("*").alias("count")
        )
        members = lookup_join(
            sketched, store(digest_counts.filter("count > 1")), ["digest"], "left"
        )
        members = members.withColumn(
            "node", when(is_eligible, coalesce("first", doc_id))
        )
        distinct_docs = store(
            members.filter(col("node") == doc_id).select(
                "doc_id", "n_shingles", "sketch"
            )
        )

        roots = _SimilaritySearch(texts, distinct_docs, similarity, store).roots()
        # Exclude ineligible rows from the join to avoid skew on the null join key.
        joined = salted_join(
            members.filter(is_eligible), roots, ["node"], ["doc_id"], "left"
        )
        with_roots = joined.unionByName(
            sketched.filter(~is_eligible), allowMissingColumns=True
        )
        component_id = coalesce("root", "node", doc_id)
        return materialize(
            with_roots.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(doc_id).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("long"), row_as_struct(docs).alias("row"))
    return lookup_join(rows, duplicate_ids.distinct(), ["doc_id"], "left_anti").select(
        "row.*"
    )


def _canonical_pair(left: str, right: str) -> list[Column]:
    return [least(left, right).alias("low"), greatest(left, right).alias("high")]


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity self-join over the ``distinct`` documents and their sketches."""

    texts: DataFrame
    distinct: DataFrame
    similarity: SimilaritySettings
    store: Materializer

    def roots(self) -> DataFrame:
        postings = self.store(self._shared_postings())
        head_pairs = self.store(self._pairs_with_heads(postings))
        roots = find_connected_components(self._confirmed(head_pairs), self.store)

        unsettled = self.store(self._unsettled(postings, roots))
        is_long_list = col("count") > self.similarity.short_list
        short_lists = unsettled.filter(~is_long_list)
        long_lists = unsettled.filter(is_long_list)
        other_postings = short_lists.select(
            "run", struct("doc_id", "root").alias("other")
        )
        candidates = short_lists.join(other_postings, "run").filter("root < other.root")
        candidates = candidates.select(_canonical_pair("doc_id", "other.doc_id"))
        if not long_lists.isEmpty():
            candidates = candidates.union(
                self._prefix_candidates(long_lists.select("doc_id", "root").distinct())
            )
        candidates = self.store(candidates.subtract(head_pairs))
        if candidates.isEmpty() or (new_edges := self._confirmed(candidates)).isEmpty():
            return roots
        return find_connected_components(
            new_edges.union(roots.select("root", "node")), self.store
        )

    @staticmethod
    def _pairs_with_heads(postings: DataFrame) -> DataFrame:
        """Generate candidate pairs between documents and the heads of their posting lists.

        Edited copies of a text are twice as far from each other as from the original. The document
        with the most co-occurrences (``company``) is closest to the original, so it matches the
        most copies.
        """
        head = max_by("doc_id", struct("company", "doc_id"))
        list_stats = postings.groupBy("run").agg(
            F.count("*").alias("count"), head.alias("head")
        )
        with_heads = salted_join(
            postings.select("run", "doc_id"),
            list_stats.drop("count"),
            ["run"],
            ["doc_id"],
            sizes=list_stats,
        )
        overlaps = with_heads.filter("head != doc_id").groupBy("head", "doc_id").count()
        rank = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("count"), "head")
        )
        top_heads = overlaps.withColumn("place", rank).filter(
            col("place") <= HEADS_PER_DOCUMENT
        )
        return top_heads.select(_canonical_pair("head", "doc_id"))

    def _shared_postings(self) -> DataFrame:
        """Return the postings of multi-document lists, with the list size as ``count``.

        ``company`` is a document's co-occurrence count: the other postings across all its lists.
        Similar documents share at least ``assured`` runs, so each document can be pruned from
        ``assured - 1`` lists. The longest lists are chosen, as they come from boilerplate.
        """
        length, min_runs = self.similarity.runs
        threshold = self.similarity.threshold
        sketch = col("sketch")
        # Runs wrap around. If a pair's entire union fits in a sketch, each unshared value breaks at
        # most ``length`` runs, so the remaining runs are guaranteed to be shared.
        guaranteed_runs = floor(col("n_shingles") * (1 - length * (1 - threshold)))
        is_small = col("n_shingles") <= threshold * self.similarity.sketch_size
        run_starts = self.distinct.select(
            "doc_id",
            "sketch",
            when(is_small, guaranteed_runs)
            .otherwise(min_runs)
            .cast("int")
            .alias("assured"),
            explode(sequence(lit(0), F.size(sketch) - 1)).alias("start"),
        )
        run_hash = xxhash64(
            *(sketch[(col("start") + i) % F.size(sketch)] for i in range(length))
        )
        postings = run_starts.select(run_hash.alias("run"), "doc_id", "assured")

        list_sizes = self.store(postings.groupBy("run").count().filter("count > 1"))
        shared_postings = salted_join(
            postings, list_sizes, ["run"], ["doc_id"], sizes=list_sizes
        )
        doc_window = Window.partitionBy("doc_id")
        ranked = shared_postings.select(
            "*",
            dense_rank().over(doc_window.orderBy(desc("count"), "run")).alias("place"),
            F.sum(col("count") - 1).over(doc_window).alias("company"),
        )
        return ranked.filter("place >= assured").select(
            "run", "doc_id", "count", "company"
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by estimated and then by exact Jaccard similarity."""
        with_sketches = self._with_both(pairs, self.distinct, "sketch")
        candidates = self.store(
            with_sketches.filter(self._may_be_similar(col("both"))).drop("both")
        )
        shingle_size = self.similarity.shingle_words
        threshold = self.similarity.exact_threshold
        with_texts = self._with_both(candidates, self.texts, "text").withColumnRenamed(
            "both", "texts"
        )
        verify_fn = partial(sketches.verify_batches, shingle_size, threshold)
        return self.store(map_batches(with_texts, verify_fn, candidates.schema))

    def _may_be_similar(self, sketch_pair: Column) -> Column:
        size = self.similarity.sketch_size
        threshold = self.similarity.exact_threshold
        union = F.slice(
            sort_array(array_union(sketch_pair[0], sketch_pair[1])), 1, size
        )
        overlap = F.size(
            array_intersect(union, array_intersect(sketch_pair[0], sketch_pair[1]))
        )
        # A union smaller than the sketch size is not truncated, so its estimate is exact.
        meets_threshold = (
            overlap * threshold.denominator >= F.size(union) * threshold.numerator
        )
        return meets_threshold | (F.size(union) == size) & (
            overlap >= self.similarity.assured_runs(1)
        )

    @staticmethod
    def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        """Look up ``column`` in ``table`` for each pair's two documents, as the array ``both``."""
        endpoints = pairs.withColumn("doc_id", explode(array("low", "high")))
        doc_ids = endpoints.select("doc_id").distinct()
        values = lookup_join(
            table.select("doc_id", column), doc_ids, ["doc_id"], "left_semi"
        )
        joined = salted_join(endpoints, values, ["doc_id"], ["low", "high"])
        value, doc_id = col(column), col("doc_id")
        value_pair = array(
            *(F.min(when(doc_id == col(side), value)) for side in ("low", "high"))
        )
        return joined.groupBy("low", "high").agg(value_pair.alias("both"))

    @staticmethod
    def _unsettled(postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the postings of lists that span multiple components, each with its ``root``."""
        labelled = postings.join(roots, col("doc_id") == col("node"), "left").select(
            "run", "count", "doc_id", coalesce("root", "doc_id").alias("root")
        )
        list_flags = labelled.groupBy("run").agg(
            (F.min("root") < F.max("root")).alias("divided")
        )
        list_sizes = postings.select("run", "count").distinct()
        return salted_join(
            labelled,
            list_flags.filter("divided"),
            ["run"],
            ["doc_id"],
            sizes=list_sizes,
        )

    def _prefix_candidates(self, unsettled: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

        With shingles sorted by ascending frequency, similar documents share a shingle in their
        prefixes (Xiao et al., 2008). Boilerplate sorts last, so it generates no candidates.

        Pairs just below the threshold also pass the prefix filter. A bitmap filter prunes them
        before any sketch or text is fetched: the Hamming distance between two bitmaps is at most
        the number of differing shingles (Sandes et al., 2020).
        """
        hashed = map_batches(
            lookup_join(self.texts, unsettled, ["doc_id"]),
            partial(sketches.hash_batches, self.similarity.shingle_words),
            "doc_id long, root long, hashes array<long>, bitmap array<long>",
        )
        hashed = self.store(hashed)
        postings = hashed.select(
            "doc_id",
            "root",
            F.size("hashes").alias("size"),
            explode("hashes").alias("shingle"),
        )
        counts = self.store(postings.groupBy("shingle").count().filter("count > 1"))
        shared_postings = salted_join(
            postings, counts, ["shingle"], ["doc_id"], sizes=counts
        )
        # The rank is an upper bound on a pair's overlap if this is their rarest shared shingle.
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("count"), "shingle"
        )
        ranked = shared_postings.withColumn(
            "most", dense_rank().over(frequency_window)
        ).drop("count")

        numer, denom = self.similarity.exact_threshold.as_integer_ratio()
        prefixes = ranked.filter(f"{denom}L * most >= {numer}L * size")
        probe_prefixes = self.store(
            prefixes.join(hashed.select("doc_id", "bitmap").distinct(), "doc_id")
        )
        index_prefixes = probe_prefixes.filter(
            f"{numer + denom}L * most >= {2 * numer}L * size"
        ).select(
            "shingle", struct("doc_id", "root", "size", "most", "bitmap").alias("other")
        )
        hamming_sql = " + ".join(
            f"bit_count(bitmap[{i}] ^ other.bitmap[{i}])"
            for i in range(sketches.BITMAP_BITS // 64)
        )
        candidates = salted_join(
            probe_prefixes, index_prefixes, ["shingle"], ["doc_id"]
        ).filter(
            "root != other.root AND size >= other.size AND "
            f"{numer + denom}L * least(most, other.most) >= {numer}L * (size + other.size) AND "
            f"{numer + denom}L * ({hamming_sql}) <= {denom - numer}L * (size + other.size)"
        )
        return candidates.select(_canonical_pair("doc_id", "other.doc_id"))
