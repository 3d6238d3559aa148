"""Detect files that start with a byte-order mark (BOM), which Spark's text reader strips."""

import re
import sys
import warnings

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\ufeff"


def has_byte_order_mark(uri: str) -> Column:
    """Check on the executors whether the file named by column ``uri`` starts with a BOM.

    Evaluates to false, with a warning, if PyArrow cannot open the file system.
    """

    def detect_bom(uris: pa.Array) -> pa.Array:
        return pa.array(map(_starts_with_bom, uris.to_pylist()), pa.bool_())

    return arrow_udf(detect_bom, "boolean")(uri)


def _starts_with_bom(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    except (OSError, pa.ArrowException) as error:
        warnings.warn(f"byte-order marks are ignored: {error}", stacklevel=1)
        return False
    with fs.open_input_stream(path, compression="detect") as stream:
        return stream.read(3) == BYTE_ORDER_MARK.encode()
