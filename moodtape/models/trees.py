"""NumPy routines for fitting and scoring one series' forest within a Spark task.

MLlib fits one model per job and has no isolation forest, while a study needs two small forests for
each of thousands of series. Spark therefore distributes the series across tasks, and each task
grows all trees of a forest together, level by level, using vectorised operations.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodtape.cluster import register_module_by_value

register_module_by_value(__name__)

LEAF = -1
FOREST_COLUMNS = "n_trees int, node_features array<tinyint>, node_values array<double>"


class Level(NamedTuple):
    """The `width` nodes at one depth across all trees, where `samples[i]` reaches `nodes[i]`."""

    depth: int
    width: int
    samples: np.ndarray
    nodes: np.ndarray

    def only(self, mask: np.ndarray) -> "Level":
        """Filter the level to the nodes selected by `mask` and reindex them."""
        if mask.all():
            return self
        selected = np.flatnonzero(mask[self.nodes])
        new_ids = mask.cumsum() - 1
        return Level(
            self.depth,
            mask.sum(),
            self.samples[selected],
            new_ids[self.nodes[selected]],
        )

    def pick(self, matrix: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return each sample's value for its node's `feature` from a samples-by-features matrix."""
        return matrix.take(self.samples * matrix.shape[1] + feature[self.nodes])


class Forest(NamedTuple):
    """A forest stored in breadth-first order: the roots, then the two children of each split.

    A node's value is its split threshold, or its prediction if its feature is LEAF.
    """

    n_trees: int
    node_features: np.ndarray
    node_values: np.ndarray

    @classmethod
    def from_row(cls, model: pa.Table) -> "Forest":
        """Deserialize a forest from a row containing FOREST_COLUMNS."""
        arrays = (model[name][0].values.to_numpy() for name in cls._fields[1:])
        return cls(model["n_trees"][0].as_py(), *arrays)

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf value, averaged over all trees."""
        features = self.node_features.astype(np.intp)
        is_split = features != LEAF
        left_child = self.n_trees + 2 * (is_split.cumsum() - 1)
        current_nodes = np.tile(np.arange(self.n_trees), len(points))
        offsets = np.arange(0, points.size, points.shape[1]).repeat(self.n_trees)
        active_idx = np.flatnonzero(is_split[current_nodes])
        while active_idx.size:
            node = current_nodes[active_idx]
            value = points.take(offsets[active_idx] + features[node])
            current_nodes[active_idx] = child = left_child[node] + (
                value > self.node_values[node]
            )
            active_idx = active_idx.compress(is_split[child])
        return (
            self.node_values[current_nodes]
            .reshape(len(points), self.n_trees)
            .mean(axis=1)
        )


def grow_forest(
    points: np.ndarray,
    tree_ids: np.ndarray,
    split_fn: Callable[[Level], tuple[np.ndarray, np.ndarray]],
) -> Forest:
    """Grow a forest on sampled `points`, each assigned to a tree by `tree_ids`.

    `split_fn` returns the feature and value of every node in a level.
    """
    features = []
    values = []
    n_trees = int(tree_ids.max()) + 1
    level = Level(0, n_trees, np.arange(len(points)), tree_ids)
    while level.width:
        feature, value = split_fn(level)
        features.append(feature)
        values.append(value)

        is_split = feature != LEAF
        parents = level.only(is_split)
        goes_right = (
            parents.pick(points, feature[is_split]) > value[is_split][parents.nodes]
        )
        children = 2 * parents.nodes + goes_right
        level = Level(level.depth + 1, 2 * parents.width, parents.samples, children)
    return Forest(
        n_trees, np.concatenate(features).astype(np.int8), np.concatenate(values)
    )


def interpolate_threshold(
    low: np.ndarray, high: np.ndarray, fraction: np.ndarray | float
) -> np.ndarray:
    """Interpolate a threshold that separates `low` from `high`, even for adjacent floats."""
    threshold = low + (high - low) * fraction
    return np.where(threshold < high, threshold, low)
