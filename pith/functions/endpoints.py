"""Column expressions over vertex ids: an edge's ``src`` and ``dst``, and a vertex's ``id``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# least() and greatest() skip nulls, which would silently turn (null, 5) into a self-loop.
_ENDPOINT_SQL_TEMPLATE = """CASE WHEN src <= dst THEN {} WHEN src > dst THEN {}
             ELSE raise_error('an edge has a null endpoint') END"""


def lower_endpoint() -> Column:
    """Return the smaller endpoint id (signed comparison). A null endpoint fails the job."""
    return expr(_ENDPOINT_SQL_TEMPLATE.format("src", "dst"))


def higher_endpoint() -> Column:
    """Return the larger endpoint id (signed comparison). A null endpoint fails the job."""
    return expr(_ENDPOINT_SQL_TEMPLATE.format("dst", "src"))


def explode_endpoints() -> Column:
    """Explode each edge into two ``id`` rows. A self-loop emits its vertex twice."""
    return expr("explode(array(src, dst)) AS id")


def required_id() -> Column:
    """Return the vertex ``id`` column. A null id fails the job."""
    return expr("coalesce(id, raise_error('a vertex has a null id')) AS id")
