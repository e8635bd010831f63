"""Sampling of lattice paths without replacement, using A* search with Gumbel noise.

Adding Gumbel noise to the log probability of every path and taking the top k samples k paths
without replacement (Kool et al., 2019). There are far too many paths to perturb, so the noise is
sampled top-down (Maddison et al., 2014). A priority queue holds disjoint subsets of paths, each
keyed by its maximum perturbed score, which is an exact heuristic. The path with that score is an
ordinary random sample from the subset. Once it is emitted, the remaining paths are partitioned by
where they first diverge from it, and each new subset gets its own score below that of its parent.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.lattice import Lattice

register_pickle_by_value(__name__)


class Path(NamedTuple):
    """The arcs of a segmentation and their starting byte offsets in the text."""

    arcs: np.ndarray
    places: np.ndarray


class Sample(NamedTuple):
    """A sampled path's arcs, log probability and log inclusion probability."""

    arcs: np.ndarray
    log_probability: float
    log_inclusion: float


@dataclass(order=True)
class _PathSubset:
    """Paths that share the first ``depth`` arcs of ``path`` and whose next is not in ``barred``."""

    negated_value: float
    path: Path = field(compare=False)
    depth: int = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


def sample_paths(
    lattice: Lattice, nodes: np.ndarray, walks: Sequence[Path], rng: np.random.Generator
) -> list[Sample]:
    """Sample ``len(walks)`` distinct paths, or all paths if the text has fewer.

    ``nodes`` maps each byte to its lattice node. The walks are independent random paths through
    the text. Words are also independent, so a walk can complete any path from the next word on.
    """
    heap: list[_PathSubset] = []
    samples: list[tuple[np.ndarray, float]] = []
    path = walks[0]
    score = rng.gumbel()
    depth = 0
    excluded_arcs = ()
    while True:
        arc_log_probs = lattice.log_chance.take(path.arcs)
        samples.append((path.arcs, float(arc_log_probs.sum())))

        branch_log_probs = _branch_log_probs(
            lattice, nodes, path, arc_log_probs, depth, excluded_arcs
        )
        branch_scores = branch_log_probs - np.log(
            rng.standard_exponential(len(branch_log_probs))
        )
        # Push only the best branches: too few pops remain for any other to reach the top.
        for _ in range(min(len(walks) - len(samples) + 1, len(branch_scores))):
            best = int(branch_scores.argmax())
            if branch_scores[best] > -np.inf:
                branch_excluded_arcs = (
                    *(() if best else excluded_arcs),
                    int(path.arcs[depth + best]),
                )
                neg_truncated_score = np.logaddexp(-score, -branch_scores[best])
                heapq.heappush(
                    heap,
                    _PathSubset(
                        neg_truncated_score, path, depth + best, branch_excluded_arcs
                    ),
                )
                branch_scores[best] = -np.inf

        if not heap or len(samples) == len(walks):
            break
        subset = heapq.heappop(heap)
        path = _sample_from_subset(lattice, nodes, subset, walks[len(samples)], rng)
        score = -subset.negated_value
        depth = subset.depth
        excluded_arcs = subset.barred

    threshold = -heap[0].negated_value if heap else -math.inf
    return [
        Sample(arcs, log_p, _log_inclusion_prob(log_p - threshold))
        for arcs, log_p in samples
    ]


def _branch_log_probs(
    lattice: Lattice,
    nodes: np.ndarray,
    path: Path,
    arc_log_probs: np.ndarray,
    depth: int,
    excluded_arcs: tuple[int, ...],
) -> np.ndarray:
    """Return the log probability of first diverging from ``path`` at each arc from ``depth`` on."""
    divergence_log_probs = lattice.log_other.take(path.arcs[depth:]).astype(float)
    if excluded_arcs:
        other_arcs = set(lattice.arcs_from(nodes[path.places[depth]])) - {
            *excluded_arcs,
            path.arcs[depth],
        }
        divergence_log_probs[0] = np.logaddexp.reduce(
            lattice.log_chance[sorted(other_arcs)]
        )
    return (arc_log_probs.cumsum() - arc_log_probs)[depth:] + divergence_log_probs


def _sample_from_subset(
    lattice: Lattice,
    nodes: np.ndarray,
    subset: _PathSubset,
    walk: Path,
    rng: np.random.Generator,
) -> Path:
    """Sample a path from ``subset``: finish the current word arc by arc, then follow ``walk``."""
    offset = int(subset.path.places[subset.depth])
    node, arcs, offsets = int(nodes[offset]), [], []
    while node >= 0:
        candidates = [
            arc for arc in lattice.arcs_from(node) if arc not in subset.barred
        ]
        arc = candidates[
            (lattice.log_chance[candidates] + rng.gumbel(size=len(candidates))).argmax()
        ]
        arcs.append(arc)
        offsets.append(offset)
        node, offset = int(lattice.target[arc]), offset + int(lattice.length[arc])
    suffix_start = walk.places.searchsorted(offset)
    return Path(
        np.concatenate(
            [subset.path.arcs[: subset.depth], arcs, walk.arcs[suffix_start:]]
        ),
        np.concatenate(
            [subset.path.places[: subset.depth], offsets, walk.places[suffix_start:]]
        ),
    )


def _log_inclusion_prob(margin: float) -> float:
    """Return the log probability that Gumbel noise exceeds ``-margin``."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
