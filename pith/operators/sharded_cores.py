"""Compute k-cores of graphs too large for one task, keeping the shards available for reuse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pith.errors import require_positive
from pith.functions.endpoints import explode_endpoints
from pith.operators.components import (
    can_propagate_labels,
    complete_labels,
    filter_to_largest_component,
    propagate_labels,
)
from pith.operators.cores import labelled_core
from pith.operators.rules import CascadeFromDegrees, PropagateLabels
from pith.operators.shards import Shards, needs_shards
from pith.plans.scratch import Saved, save


def should_shard_edges(edges: DataFrame) -> bool:
    """Return whether the edges exceed one task's capacity and their ids can be sent as labels."""
    endpoints = edges.select(explode_endpoints())
    return can_propagate_labels(endpoints) and needs_shards(
        edges.sparkSession, 2 * edges.count()
    )


class ShardedCores:
    """Compute the k-cores of several versions of a graph with a single shuffle of the edges.

    ``version_filters`` maps each version name to a predicate that selects its edges. Additional
    ``weights`` are passed to ``Shards``. Use within ``short_lived_scratch``.
    """

    def __init__(
        self,
        edges: DataFrame,
        k: int,
        version_filters: Mapping[str, Column],
        *weights: str,
    ):
        require_positive(k=k)
        self._edges = edges
        self._k = k
        self._versions = version_filters
        for name, predicate in version_filters.items():
            edges = edges.withColumns(
                {
                    f"{endpoint}_{name}": predicate.cast("long")
                    for endpoint in ("src", "dst")
                }
            )
        self.shards = Shards(None, edges, weights=[*version_filters, *weights])

    def members(self, version: str) -> Saved:
        """Return the (id, degree, component) rows of the given version's k-core."""
        edges = self._edges.where(self._versions[version]).select("src", "dst")
        if not self.shards.run(CascadeFromDegrees({version: self._k})):
            return labelled_core(edges, self._k).members
        slack_col = f"{version}_slack"
        labelled = propagate_labels(
            self.shards, slack_col, "wave", rule=PropagateLabels(along=version)
        )
        degree = (col(slack_col) + self._k).alias("degree")
        core_members = labelled.where("wave = 0").select(
            "id", degree, labelled.columns[-1]
        )
        return complete_labels(edges, save(core_members, n_ends=F.sum("degree")), ())


def find_largest_core_in_shards(
    edges: DataFrame, k: int, *weights: str
) -> tuple[Saved, Shards]:
    """Return the (id, degree) rows of the largest k-core component and the full graph's shards.

    The saved rows include the ``n_ends`` measure. Every arc has a ``weight`` of 1 in addition to
    ``weights``.
    """
    cores = ShardedCores(edges, k, {"weight": lit(True)}, *weights)
    members = filter_to_largest_component(cores.members("weight")).select(
        "id", "degree"
    )
    return save(members, n_ends=F.sum("degree")), cores.shards
