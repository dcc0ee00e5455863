"""Connected components of a link table by repeated contraction.

Every round sends each node to the first node of its neighbourhood in an order that
changes with the rounds, and replaces links by links between those. A star collapses in
two rounds and a chain loses a constant share of its nodes per round, so the number of
rounds grows with the logarithm of the largest component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.tables import keep


class Groups:
    """Positions 0 to n - 1, merged by links; a group is named by one of its positions."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.of[a], self.of[b]
            apart = a != b
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.of, high, low)
            while (self.of != self.of[self.of]).any():
                self.of = self.of[self.of]
            a, b = low, high


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) of one type -> (node, root): nodes share a root when links join them.

    Nodes without a link to another node do not appear. Repeated links, links in both
    directions and links of a node to itself are allowed; links with a null end are ignored.
    """
    links = keep(links.select("a", "b").where("a != b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps) // 2)).alias("h"), c.alias("n"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = keep(ends.groupBy("a").agg(F.min(order(F.col("b"))).alias("m"))
                    .select(F.col("a").alias("node"),
                            F.least(F.col("m"), order(F.col("a")))["n"].alias("root")), "roots")
        steps.append(step)
        links = keep(links.join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                     .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                     .where("ra != rb")
                     .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                     .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        found = (found.join(step.select(F.col("node").alias("root"), F.col("root").alias("next")),
                            "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return keep(found, "components")
