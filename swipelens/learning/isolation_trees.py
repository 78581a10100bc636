"""NumPy implementation of an isolation tree (Liu, Ting and Zhou, 2008), run inside Spark tasks.

Each tree is stored as a complete binary tree in level order. Branches that terminate early are
padded with left children, so traversal is vectorised over a batch with no per-row loop.
"""

import math

import numpy as np


def expected_path_length(rows: int) -> float:
    """Return the average path length of a random isolation tree built on ``rows`` samples."""
    if rows <= 2:
        return max(rows - 1.0, 0.0)
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def build_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build a tree: ``feature`` and ``cut`` per split, and normalised path ``length`` per leaf."""
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    n_leaves = 2**max_depth
    features = np.zeros(n_leaves, dtype=np.int32)
    thresholds = np.full(n_leaves, np.inf)
    lengths = np.ones(n_leaves)
    expected_length = expected_path_length(len(sample))
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        mins = rows.min(axis=0, initial=np.inf)
        maxs = rows.max(axis=0, initial=-np.inf)
        candidate_features = np.flatnonzero(mins < maxs)
        if depth < max_depth and candidate_features.size:
            split_feature = features[node] = rng.choice(candidate_features)
            thresholds[node] = rng.uniform(mins[split_feature], maxs[split_feature])
            right_mask = rows[:, split_feature] > thresholds[node]
            stack.append((2 * node, depth + 1, rows[~right_mask]))
            stack.append((2 * node + 1, depth + 1, rows[right_mask]))
        elif expected_length:
            leftmost_leaf = (node << (max_depth - depth)) - n_leaves
            lengths[leftmost_leaf] = (
                depth + expected_path_length(len(rows))
            ) / expected_length
    return {"feature": features, "cut": thresholds, "length": lengths}


def path_lengths(tree: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Return each row's path length, normalised by the expected path length."""
    n_leaves = len(tree["length"])
    values = rows.ravel()
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    node = np.ones(len(rows), dtype=np.intp)
    features = tree["feature"].astype(np.intp)
    for _ in range(n_leaves.bit_length() - 1):
        node += node + (
            values.take(row_offsets + features.take(node)) > tree["cut"].take(node)
        )
    return tree["length"].take(node - n_leaves)
