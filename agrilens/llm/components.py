"""Connected components of a link table, as DataFrame jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import materialize


class Groups:
    """Which of n items of one task belong together; merging takes whole arrays of pairs."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put a[i] and b[i] together, for every i."""
        while True:
            a, b = self.first[a], self.first[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            above = np.arange(len(self.first))
            np.minimum.at(above, np.maximum(a, b), np.minimum(a, b))
            while (above[above] != above).any():
                above = above[above]
            self.first = above[self.first]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link for each item but the first of its group, which tie all groups together."""
        rest = np.flatnonzero(self.first != np.arange(len(self.first)))
        return rest, self.first[rest]


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b, two nodes that belong together, in any order; repeated rows
    and rows with a null or two equal ends add nothing. Returns node and component for every linked
    node but the smallest of each component; nothing for an empty table.

    Each round points every neighbour of a node at the least node next to it, first those above the
    node, then those below. Chains shrink by a constant factor a round and stars stay stars. Each round is
    written to the shared work folder, so no plan grows and a lost executor costs one round.
    """
    pairs = (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    pairs = materialize(pairs, "links")
    for _ in range(max_rounds):
        # Above: each higher neighbour of a node hangs on the node's least neighbour.
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("near")).select(
            "node", F.least("node", "near").alias("least")
        )
        raised = pairs.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low")).distinct()
        # Below: a node and its lower neighbours hang on the least of them.
        lowest = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        lowered = (
            raised.join(lowest, F.col("high") == F.col("node"))
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .filter(F.col("high") != F.col("low"))
            .distinct()
        )
        following = materialize(lowered, "links")
        stars = following.agg(F.count(F.lit(1)), F.count_distinct("high")).first()
        inner = following.join(following.select(F.col("low").alias("high")).distinct(), "high", "left_semi")
        pairs = following
        if stars[0] == stars[1] and inner.isEmpty():
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
