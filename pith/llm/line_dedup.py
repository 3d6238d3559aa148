"""Remove lines repeated across many documents, using only built-in Spark functions.

Each line is hashed once, and only hashes and line numbers are shuffled. The hashes are added to a
``LineIndex`` in batches, then frequent lines are removed from every document except their owner.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from pith.llm.corpus import select_id_and_text, sanitize_text
from pith.llm.line_index import LINE_KEY, LineIndex
from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.scratch import Saved, save, create_scratch_folder, short_lived_scratch
from pith.plans.sizing import broadcast_if_small


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key is repeated if
    it has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.
    """

    min_length: int = 40
    min_documents: int = 5


def deduplicate_lines(
    documents: DataFrame,
    rule: LineRule = LineRule(),
    index: LineIndex | None = None,
    n_batches: int = 4,
) -> DataFrame:
    """Remove repeated lines, returning one (doc_id, text, n_lines, n_dropped) row per input row.

    Documents are added to ``index`` (a new one by default) in ``n_batches`` descending id ranges.
    The largest id containing a repeated line therefore keeps all its occurrences, unless the line
    already has an owner from an earlier load into the same index. A null or empty text counts as
    one empty line. Rows that share an id count as one document; rows with a null id are neither
    counted nor changed.
    """
    rewritten = _rewrite_documents(documents, rule, index, n_batches)
    return rewritten.select("doc_id", "text", "n_lines", "n_dropped")


def drop_repeated_lines(
    documents: DataFrame,
    rule: LineRule = LineRule(),
    index: LineIndex | None = None,
    n_batches: int = 4,
) -> DataFrame:
    """Remove repeated lines as ``deduplicate_lines`` does, and drop documents that become blank."""
    rewritten = _rewrite_documents(documents, rule, index, n_batches)
    text = expr("IF(n_dropped = 0, row.text, text)")
    return (
        rewritten.where(r"n_dropped = 0 OR text RLIKE r'\S'")
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    """Return (doc_id, text_hash, line_no, key_high, key_low) per line whose key is long enough."""
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    lines = texts.withColumn("text_hash", xxhash64("text")).select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowercased = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.withColumn("line", btrim("line", lit(string.whitespace)))
        .where(length("line") >= min_length)
        .withColumn("key", lowercased)
        .withColumns({"key_high": xxhash64("key"), "key_low": xxhash64(lit(1), "key")})
        .drop("line", "key")
    )


def _find_lines_to_drop(
    documents: DataFrame, rule: LineRule, index: LineIndex, n_batches: int
) -> Saved:
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, not {n_batches}")
    hashes = line_hashes(documents, rule.min_length)
    with short_lived_scratch() as keep:
        lines = save(hashes, lowest=F.min("doc_id"), highest=F.max("doc_id"))
        min_id = lines.measures["lowest"] or 0
        max_id = lines.measures["highest"] or 0
        range_size = (max_id - min_id) // n_batches + 1
        for upper_id in range(max_id, min_id - 1, -range_size):
            index.add(
                lines.frame.where(
                    col("doc_id").between(
                        max(upper_id - range_size + 1, min_id), upper_id
                    )
                )
            )
        repeated_lines = save(
            index.entries().where(col("n_documents") >= rule.min_documents)
        )
        line_join = SkewAwareJoin(
            LINE_KEY, load="n_documents", spread=["doc_id", "line_no"]
        )
        lines_to_drop = line_join.stored(lines.frame, repeated_lines).where(
            "doc_id != owner"
        )
        return keep(save(lines_to_drop.select("doc_id", "text_hash", "line_no")))


def _rewrite_documents(
    documents: DataFrame, rule: LineRule, index: LineIndex | None, n_batches: int
) -> DataFrame:
    """Return the ``deduplicate_lines`` columns plus the original input row as a ``row`` struct."""
    spark = documents.sparkSession
    index = index or LineIndex(spark, create_scratch_folder(spark, "line-index"))
    lines_to_drop = _find_lines_to_drop(documents, rule, index, n_batches)
    join_keys = ["doc_id", "text_hash"]
    dropped_by_text = lines_to_drop.frame.groupBy(join_keys).agg(
        collect_set("line_no").alias("dropped")
    )
    rows = documents.select(
        col("doc_id").cast("long"),
        xxhash64(sanitize_text()).alias("text_hash"),
        struct("*").alias("row"),
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return (
        rows.join(
            broadcast_if_small(dropped_by_text, lines_to_drop.n_rows), join_keys, "left"
        )
        .withColumn("lines", split(sanitize_text("row.text"), "\n"))
        .selectExpr(
            "doc_id",
            "row",
            rf"array_join(IF(dropped IS NULL, lines, {remaining_lines}), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "IF(dropped IS NULL, 0L, size(dropped)) AS n_dropped",
        )
    )
