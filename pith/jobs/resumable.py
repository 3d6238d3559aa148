"""A checkpointed job for the largest connected k-core that can resume after any interruption."""

from pyspark.sql import DataFrame

from pith.errors import require_positive
from pith.graph import Graph
from pith.operators.components import filter_to_largest_component, label_components
from pith.operators.edges import canonicalize_edges, get_induced_edges
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.operators.vertices import with_names
from pith.plans.scratch import Saved, save, short_lived_scratch
from pith.sources.csv_output import CsvExport
from pith.sources.versioned import AppendTable


def run_resumable_core_job(
    graph: Graph,
    k: int,
    checkpoint_dir: str,
    output_dir: str,
    max_passes: int | None = None,
) -> CsvExport | None:
    """Export the largest connected k-core, resuming from any checkpoint in ``checkpoint_dir``.

    The remaining vertices are checkpointed after every peeling pass, and the largest component
    before the export starts. Checkpoints are keyed by ``k`` and a fingerprint of the edges, so a
    run never resumes from a different input's state. Vertex names are not checkpointed; they are
    re-read at export time.

    The outputs are ``core-nodes.csv`` and ``core-edges.csv``. Their names have no timestamp, so a
    restart overwrites any partial output from the interrupted run.

    If ``max_passes`` is set, this call only runs up to that many peeling passes and returns
    ``None``. This lets a long run be split across several maintenance windows.
    """
    require_positive(k=k)
    if max_passes is not None:
        require_positive(max_passes=max_passes)
    spark = graph.edges.sparkSession
    edges = canonicalize_edges(graph.edges.select("src", "dst"))
    run_dir = f"{checkpoint_dir}/k{k}-{_fingerprint_edges(edges)}"
    passes_table = AppendTable(
        spark, f"{run_dir}/passes", "id long, degree long, pinned boolean"
    )
    members_table = AppendTable(spark, f"{run_dir}/members", "id long")
    export = CsvExport(output_dir, stamp="core")
    with short_lived_scratch():
        if not members_table.versions():
            remaining = _resume_peeling(edges, k, passes_table, max_passes)
            if max_passes is not None:
                return None
            components = label_components(
                save(get_induced_edges(edges, remaining.lookup())).frame
            )
            members_table.append(
                filter_to_largest_component(components).select("id"), version=0
            )
        members = members_table.read()
        export.write(
            Graph(
                with_names(members, graph.vertices), get_induced_edges(edges, members)
            )
        )
    return export


def _fingerprint_edges(edges: DataFrame) -> str:
    """Return a fingerprint of the edge multiset, independent of row order and partitioning."""
    totals = edges.selectExpr(
        "count(*)", "sum(CAST(xxhash64(src, dst) AS decimal(38, 0)))"
    )
    n_edges, checksum = totals.first()
    return f"{n_edges}-{int(checksum or 0) % 2**128:032x}"


def _resume_peeling(
    edges: DataFrame, k: int, passes_table: AppendTable, max_passes: int | None
) -> Saved:
    """Resume peeling from the last checkpoint, checkpoint each pass, and return the last state."""
    peeling = Peeling(edges, [DegreeConstraint("degree", k)])
    last_pass = max(passes_table.versions(), default=0)
    states = peeling.passes(
        passes_table.scan([last_pass]).drop("version")
        if last_pass
        else peeling.all_standing()
    )
    state = next(states)
    for n_new_passes, state in enumerate(states, start=1):
        passes_table.append(state.frame, last_pass + n_new_passes)
        if n_new_passes == max_passes:
            break
    return state
