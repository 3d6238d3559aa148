"""Near-duplicate detection using MinHash LSH, verification and connected components.

Documents with identical shingle sets are first collapsed into one representative. Representatives
that share a bucket are candidates, but pairs are never materialized. Instead, candidates are
grouped into tiles of bounded size. Each tile compares signatures, then full shingle sets, and
returns only a spanning forest. There are two passes:

1. Each candidate is assigned to at most two tiles of likely duplicates. This takes linear work and
   connects most of even the largest cluster.
2. Buckets that still span several components are resolved exactly: members outside the largest
   component are compared with all other members, block by block. No bucket is capped and no
   candidate is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count_if, expr, struct

from pith.llm.batches import map_batches
from pith.llm.corpus import select_id_and_text
from pith.llm.minhash import VERIFICATION_SCHEMA, SKETCH_SCHEMA, MinHash
from pith.llm.star_components import star_components
from pith.llm.words import map_texts
from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.scratch import Saved, save, short_lived_scratch

BLOCK_DOCUMENTS = 1000

# A document uses one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 1000
# The first pass only needs to find some duplicate of each document, so its blocks can be smaller.
_FIRST_PASS_FRACTION = 1 / 8
_SHINGLE_SET_KEY = ["set_high", "set_low"]


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates, returning (doc_id, n_shingles, component_id, kept) per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    A text without words matches nothing. Rows that share an id are treated as one document with
    the edges of all its texts. Rows with a null id are not clustered: they have no component and
    are kept. ``block_documents`` limits memory per task and does not affect the result.
    """
    texts = select_id_and_text(documents)
    sketched = texts.select(
        "doc_id", map_texts(col("text"), minhash.sketch, SKETCH_SCHEMA).alias("it")
    )
    sketches = save(sketched.select("doc_id", "it.*")).frame
    is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
    duplicate_sets = save(_find_shared_keys(sketches, _SHINGLE_SET_KEY).drop("highest"))
    set_join = SkewAwareJoin(
        _SHINGLE_SET_KEY, load="n_rows", spread=["doc_id"], how="left"
    )
    with_nodes = set_join.stored(sketches, duplicate_sets).withColumn(
        "node", expr(f"IF({is_eligible}, coalesce(lowest, doc_id), doc_id)")
    )
    with short_lived_scratch() as keep:
        representatives = with_nodes.where(f"{is_eligible} AND node = doc_id")
        roots = keep(
            _Candidates(texts, representatives, minhash, block_documents).roots()
        )
    return (
        with_nodes.join(roots.lookup(), "node", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(root, node) AS component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, and all rows with a null id.

    If several rows share a kept id, only one is retained: the one whose text sorts first.
    """
    clusters = cluster_near_duplicates(documents, minhash).where("doc_id IS NOT NULL")
    id_counts = clusters.groupBy("doc_id", "kept").count()
    affected_ids = save(
        id_counts.where("NOT kept OR count > 1"), n_repeated=count_if("kept")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(affected_ids.lookup("doc_id"), "doc_id", "left_anti")
    if affected_ids.measures["n_repeated"]:
        duplicate_id_rows = rows.join(
            affected_ids.lookup().where("kept"), "doc_id", "left_semi"
        )
        min_text_row = expr("min_by(row, coalesce(row.text, '')) AS row")
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id").agg(min_text_row)
        )
    return deduplicated.select("row.*")


def _find_shared_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the keys shared by multiple documents, with their min id, max id and row count."""
    aggs = map(
        expr, ["min(doc_id) AS lowest", "max(doc_id) AS highest", "count(*) AS n_rows"]
    )
    return df.groupBy(*key_cols).agg(*aggs).where("lowest < highest")


class _Candidates:
    """Two-pass clustering of the representatives that share an LSH bucket."""

    def __init__(
        self, texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_size: int
    ):
        self._minhash = minhash
        entries = sketches.selectExpr(
            "doc_id",
            f"(1 + n_shingles / {_SHINGLES_PER_SLOT}) / {block_size} AS load",
            "posexplode(buckets) AS (band, bucket)",
        )
        buckets = save(_find_shared_keys(entries, ["bucket"]))
        bucket_join = SkewAwareJoin(["bucket"], load="n_rows", spread=["doc_id"])
        self._members = save(bucket_join.stored(entries, buckets))
        aggs = [
            "min(lowest) AS lowest",
            "max(highest) AS highest",
            "max(n_rows) AS n_rows",
        ]
        by_document = self._members.frame.groupBy("doc_id")
        self._homes = save(
            by_document.agg(F.max("load").alias("load"), *map(expr, aggs))
        )
        candidate_texts = texts.join(
            self._homes.lookup("doc_id"), "doc_id", "left_semi"
        ).distinct()
        verification_col = map_texts(
            col("text"), minhash.evidence, VERIFICATION_SCHEMA
        ).alias("it")
        self._evidence = save(
            candidate_texts.select("doc_id", verification_col).select("doc_id", "it.*")
        ).frame

    def roots(self) -> Saved:
        """Return a (node, root) row for each representative connected to one with a smaller id."""
        tile_assignments = save(self._seats())
        roots = star_components(self._links(self._family_tiles(tile_assignments)))
        block_assignments = save(self._unsettled(tile_assignments, roots))
        if not block_assignments.n_rows:
            return roots
        second_pass_edges = save(self._links(self._bucket_tiles(block_assignments)))
        if not second_pass_edges.n_rows:
            return roots
        return star_components(second_pass_edges.frame.union(roots.frame))

    def _seats(self) -> DataFrame:
        """Assign each document to one tile by the min id in its buckets and another by the max.

        The two assignments partition a large cluster into blocks independently, which connects the
        blocks. A document whose buckets all have only two members needs just the first assignment.
        """
        assigned = self._homes.frame
        n_blocks = ceil(F.sum("load") / _FIRST_PASS_FRACTION).alias("n_blocks")
        for seed, group_col in enumerate(("lowest", "highest")):
            large_groups = (
                self._homes.frame.groupBy(group_col).agg(n_blocks).where("n_blocks > 1")
            )
            group_join = SkewAwareJoin(
                [group_col], load="n_blocks", spread=["doc_id"], how="left"
            )
            assigned = group_join.computed(assigned, large_groups, self._homes.n_rows)
            block = f"pmod(xxhash64({seed}, doc_id), coalesce(n_blocks, 1))"
            tile_id = expr(f"xxhash64({seed}, {group_col}, {block})")
            assigned = assigned.withColumn(f"by_{group_col}", tile_id).drop("n_blocks")
        return assigned.selectExpr(
            "doc_id",
            "IF(n_rows > 2, array(by_lowest, by_highest), array(by_lowest)) AS seats",
        )

    def _family_tiles(self, tile_assignments: Saved) -> DataFrame:
        return self._evidence.join(tile_assignments.lookup(), "doc_id").selectExpr(
            "explode(seats) AS tile",
            "doc_id AS label",
            "0 AS band",
            "true AS asks",
            "true AS answers",
            "signature",
            "shingles",
        )

    def _unsettled(self, tile_assignments: Saved, roots: Saved) -> DataFrame:
        """Assign blocks to the members of buckets that may still contain an undetected edge.

        A bucket is resolved once its members are connected or have all been compared in one tile.
        In an unresolved bucket, blocks numbered ``n_minor`` and above hold the largest component.
        """
        labelled = (
            self._members.frame.join(tile_assignments.lookup(), "doc_id")
            .join(roots.lookup(col("node").alias("doc_id"), "root"), "doc_id", "left")
            .withColumn("label", coalesce("root", "doc_id"))
        )
        component_aggs = [
            "sum(load) AS load",
            "min(seats[0]) AS low",
            "max(seats[0]) AS high",
        ]
        bucket_aggs = [
            "count(*) > 1 AND min(low) < max(high) AS unsettled",
            "max_by(label, load) AS major",
            "ceil(max(load)) AS n_major",
            "greatest(ceil(sum(load) - max(load)), 1) AS n_minor",
            "sum(load) AS bucket_load",
        ]
        component_stats = labelled.groupBy("bucket", "label").agg(
            *map(expr, component_aggs)
        )
        bucket_stats = component_stats.groupBy("bucket").agg(*map(expr, bucket_aggs))
        # Include large buckets even when resolved, so that the skew-aware join still splits them.
        selected_buckets = bucket_stats.where("unsettled OR bucket_load > 1")
        bucket_join = SkewAwareJoin(["bucket"], load="bucket_load", spread=["doc_id"])
        joined = bucket_join.computed(
            labelled, selected_buckets, self._members.n_rows // 2
        )
        id_hash = "xxhash64(doc_id)"
        return joined.where("unsettled").selectExpr(
            "doc_id",
            "label",
            "bucket",
            "band",
            f"IF(label = major, n_minor + pmod({id_hash}, n_major), pmod({id_hash}, n_minor)) AS block",
            "IF(label = major, n_minor, n_minor + n_major) AS n_partners",
        )

    def _bucket_tiles(self, block_assignments: Saved) -> DataFrame:
        assigned = self._evidence.join(block_assignments.lookup(), "doc_id")
        return assigned.selectExpr(
            "*", "explode(sequence(0, n_partners - 1)) AS other"
        ).selectExpr(
            "struct(bucket, band, least(block, other), greatest(block, other)) AS tile",
            "label",
            "band",
            "block <= other AS asks",
            "block >= other AS answers",
            "signature",
            "shingles",
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
        return map_batches(partitioned, self._minhash.link_tiles, "a long, b long")
