"""K-cores of the edges added in each calendar week. All weeks are peeled in the same passes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub, lit

from pith.errors import require_positive
from pith.functions.events import is_addition, week_start
from pith.operators.components import largest_component_labels
from pith.operators.cores import find_core_members, labelled_core
from pith.operators.edges import canonicalize_edges
from pith.plans.scratch import Saved, save

WEEK_KEY = ["week_start"]


def get_weekly_edges(events: DataFrame) -> Saved:
    """Materialize the distinct (week_start, src, dst) additions, with a ``last_week`` metric."""
    added = canonicalize_edges(events.where(is_addition()))
    weekly_edges = added.select(
        week_start().alias("week_start"), "src", "dst"
    ).distinct()
    return save(weekly_edges, last_week=F.max("week_start"))


def weekly_cores(events: DataFrame, k: int) -> DataFrame:
    """Return each week's k-core as (week_start, id, component, in_largest)."""
    require_positive(k=k)
    members = labelled_core(get_weekly_edges(events).frame, k, WEEK_KEY).members
    largest = largest_component_labels(members, WEEK_KEY).withColumn(
        "in_largest", lit(True)
    )
    flagged = members.frame.join(largest, [*WEEK_KEY, "component"], "left")
    return flagged.select("week_start", "id", "component", "in_largest").fillna(False)


def compute_core_tenure(events: DataFrame, k: int) -> DataFrame:
    """Return (id, n_weeks, longest_run, first_week, last_week) per member of any weekly k-core."""
    require_positive(k=k)
    members = find_core_members(get_weekly_edges(events).frame, k, WEEK_KEY).frame
    # A vertex has at most one row per calendar week, so no window partition can be large.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("week_start"))
    runs = (
        members.withColumn("run", date_sub("week_start", 7 * row_number))
        .groupBy("id", "run")
        .agg(
            count("*").alias("length"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        )
    )
    return runs.groupBy("id").agg(
        F.sum("length").alias("n_weeks"),
        F.max("length").alias("longest_run"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )
