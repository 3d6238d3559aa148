"""Find densely connected subgraphs of large graphs with Spark."""

from pith.errors import GraphInputError, MalformedInputError, MultigraphError
from pith.graph import Graph
from pith.jobs.core_job import run_core_job
from pith.operators.components import connected_components, largest_component
from pith.operators.cores import k_core, largest_k_core
from pith.operators.edges import undirected_edges
from pith.operators.hierarchy import NestedCores
from pith.operators.shells import all_core_numbers
from pith.sources.csv_input import read_edges, read_vertices
from pith.sources.csv_output import CsvExport

__all__ = [
    "CsvExport",
    "Graph",
    "GraphInputError",
    "MalformedInputError",
    "MultigraphError",
    "NestedCores",
    "all_core_numbers",
    "connected_components",
    "k_core",
    "largest_component",
    "largest_k_core",
    "read_edges",
    "read_vertices",
    "run_core_job",
    "undirected_edges",
]
