"""Batch and streaming queries over the edge change log."""

from pyspark.sql import DataFrame, SparkSession

from pith.jobs.core_number_store import CoreNumberStore
from pith.jobs.edge_store import EdgeStore
from pith.operators import changes, weekly
from pith.plans.scratch import create_output_folder
from pith.sources import archives
from pith.sources.tables import load_edges, load_events, load_table
from pith.streaming import monitors, structure
from pith.streaming.files import EdgeFileLoader, watch_folder

_BATCHES = 3


def _replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.replay_as_stream(load_events(spark, data_dir), _BATCHES)


def _create_edge_store(spark: SparkSession, data_dir: str) -> EdgeStore:
    edge_store = EdgeStore(spark, create_output_folder(spark, "edges"))
    edge_store.load(load_edges(spark, data_dir))
    return edge_store


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the edge table in batches and return the updated table."""
    edge_store = _create_edge_store(spark, data_dir)
    edge_store.apply_log(load_events(spark, data_dir), _BATCHES)
    return edge_store.edges()


def update_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log and return the vertices whose stored core number changed."""
    edge_store = _create_edge_store(spark, data_dir)
    core_number_store = CoreNumberStore(
        spark, create_output_folder(spark, "core-numbers"), edge_store
    )
    core_number_store.update(version=0)
    return core_number_store.update(edge_store.apply(load_events(spark, data_dir)))


def core_membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare membership of the largest connected 3-core before and after the logged changes."""
    events = load_events(spark, data_dir)
    return changes.core_membership_diff(load_edges(spark, data_dir), events, k=3)


def core_component_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how the logged changes create, merge, split and dissolve 3-core components."""
    events = load_events(spark, data_dir)
    return changes.core_component_lineage(load_edges(spark, data_dir), events, k=3)


def weekly_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-core of the edges added in each week."""
    return weekly.weekly_cores(load_events(spark, data_dir), k=3)


def core_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's total weeks and longest consecutive run in the weekly 3-core."""
    return weekly.compute_core_tenure(load_events(spark, data_dir), k=3)


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported edge files as a stream and return the resulting edge table."""
    input_dir = archives.restore_files(load_table(spark, data_dir, "edge_lines"))
    job = EdgeFileLoader(
        spark, create_output_folder(spark, "loader"), archives.restored_file_name
    )
    batch_size = archives.compute_files_per_batch(spark, input_dir, _BATCHES)
    return job.catch_up(watch_folder(spark, input_dir, batch_size))


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into an empty graph and return each vertex's degree."""
    job = monitors.DegreeTracker(spark, create_output_folder(spark, "degrees"))
    return job.catch_up(_replay_events(spark, data_dir))


def stream_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex pairs that the stream adds more than once."""
    job = monitors.ParallelEdgeDetector(
        spark, create_output_folder(spark, "parallel-edges")
    )
    return job.catch_up(_replay_events(spark, data_dir))


def stream_min_degree_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed event at which each vertex first reaches degree 3."""
    job = monitors.MinDegreeAlerts(spark, create_output_folder(spark, "alerts"), k=3)
    return job.catch_up(_replay_events(spark, data_dir))


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's edge changes, affected vertices and late events per day."""
    job = monitors.DailyActivity(spark, create_output_folder(spark, "activity"))
    return job.catch_up(_replay_events(spark, data_dir))


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components formed by the streamed edge additions."""
    job = structure.ComponentTracker(spark, create_output_folder(spark, "components"))
    return job.catch_up(_replay_events(spark, data_dir))


def stream_largest_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the stored graph and return the largest connected 3-core."""
    edges = load_edges(spark, data_dir)
    job = structure.LargestCoreTracker(
        spark, create_output_folder(spark, "largest-core"), edges, k=3
    )
    return job.catch_up(_replay_events(spark, data_dir))
