"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are removed first. The distinct lines are bucketed by MinHash LSH, and the lines in
each bucket are compared by exact Jaccard similarity in bounded-size tiles that emit only a spanning
forest. Skewed buckets are salted across several tiles. After union-find merges the tile results,
lines in different tiles are also compared, unless both already belong to the bucket's largest
component. A large cluster of near duplicates therefore takes linear work, without losing any
connectivity within a bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.batches import sizes_to_offsets, run_bounds, rebatch_by_key
from shelfgraph.llm.corpus import (
    join_results,
    document_key,
    prepare_for_python_tasks,
    semi_join_by_row_number,
    temp_column_name,
    text_or_empty,
    text_workspace,
)
from shelfgraph.llm.shared_buckets import find_shared_buckets
from shelfgraph.llm.shingles import LineSimilarity
from shelfgraph.llm.union_find import find_roots, find_component_representatives
from shelfgraph.plans.joins import SkewedRows, join_lookup
from shelfgraph.plans.scratch import materialize

_TILE_LINES = 64
_BANDS_PER_BATCH = 2**18

# Estimate bucket sizes from a 1-in-N sample of lines. This affects partitioning only, not the result.
_ESTIMATE_SAMPLING_INTERVAL = 32


def _is_blank(line_col: str) -> Column:
    return F.ltrim(line_col, F.lit(" \t\r\x0b\x0c")) == ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return ``node, line, first``: each distinct line with its id and first occurrence.

    Blank lines are not deduplicated.
    """
    keyed_docs = prepare_for_python_tasks(docs.select("doc_id", "text")).select(
        document_key(), text_or_empty().alias("text")
    )
    lines = keyed_docs.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    occurrences = lines.select("line", F.struct("doc", "number").alias("place"))
    deduplicated = occurrences.groupBy(
        "line", F.when(_is_blank("line"), F.col("place"))
    ).agg(F.min("place").alias("first"))
    return materialize(
        deduplicated.select(
            F.monotonically_increasing_id().alias("node"), "line", "first"
        )
    )


def _collect_tile_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect each tile's nodes from ``tile, crowd, node`` rows sorted by tile.

    Single-node tiles are dropped unless they belong to a skewed bucket.
    """
    for batch in rebatch_by_key(batches, "tile", _BANDS_PER_BATCH):
        bounds = run_bounds(batch["tile"].to_numpy())
        sizes = np.diff(bounds)
        skewed_bucket_ids = batch["crowd"].take(bounds[:-1])
        needs_comparison = (sizes > 1) | skewed_bucket_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        nodes = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes[needs_comparison]),
            batch["node"].filter(np.repeat(needs_comparison, sizes)),
        )
        yield pa.record_batch(
            {"crowd": skewed_bucket_ids.filter(needs_comparison), "nodes": nodes}
        )


def _bucket_tiles(bucketed_nodes: DataFrame) -> DataFrame:
    """Return ``crowd, nodes`` per tile; ``crowd`` is the bucket id if the bucket was salted, else null."""
    sample = bucketed_nodes.filter(
        F.pmod(F.xxhash64("node"), F.lit(_ESTIMATE_SAMPLING_INTERVAL)) == 0
    )
    num_tiles = F.ceil(F.count("*") * _ESTIMATE_SAMPLING_INTERVAL / _TILE_LINES).alias(
        "tiles"
    )
    skewed_buckets = materialize(
        sample.groupBy("bucket").agg(num_tiles).filter("tiles > 1")
    )
    salted = (
        SkewedRows(bucketed_nodes, "bucket", origin=sample)
        .join(skewed_buckets, "left")
        .selectExpr(
            "bucket ^ coalesce(pmod(xxhash64(bucket, node), tiles), 0) as tile",
            "if(tiles is null, null, bucket) as crowd",
            "node",
        )
    )
    by_tile = salted.repartition("tile").sortWithinPartitions("tile")
    return materialize(
        by_tile.mapInArrow(_collect_tile_nodes, "crowd long, nodes array<long>")
    )


def _build_cross_block_tiles(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``tile, node`` rows pairing each outlier block with every other block in its skewed bucket.

    Outliers are lines outside the bucket's largest connected component.
    """
    members = tiles.filter("crowd is not null").select(
        "crowd", F.explode("nodes").alias("node")
    )
    members = materialize(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    block_counts = (
        members.groupBy("crowd", "root")
        .count()
        .groupBy("crowd")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.ceil(F.max("count") / _TILE_LINES).alias("main_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / _TILE_LINES).alias(
                "stray_blocks"
            ),
        )
    )
    block_expr = "if(root = main, stray_blocks + pmod(hash(node), main_blocks), pmod(hash(node), stray_blocks))"
    other_block_expr = (
        "explode(sequence(0, stray_blocks + if(root = main, 0, main_blocks) - 1))"
    )
    block_pairs = join_lookup(
        members, block_counts.filter("stray_blocks > 0"), "crowd"
    ).selectExpr(
        "crowd", "node", f"{block_expr} as block", f"{other_block_expr} as facing"
    )
    return block_pairs.selectExpr(
        "xxhash64(crowd, least(block, facing), greatest(block, facing)) as tile", "node"
    )


def _drop_subsumed_tiles(tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles by ``nodes`` and drop subsets of a larger tile with the same first node.

    Each node belongs to one tile per band, which bounds the group size.
    """
    distinct_tiles = (
        tiles.filter(F.size("nodes") > 1)
        .select(F.sort_array("nodes").alias("nodes"))
        .distinct()
    )
    grouped = distinct_tiles.groupBy(F.col("nodes")[0]).agg(
        F.collect_list("nodes").alias("tiles")
    )
    is_subsumed = "exists(tiles, other -> size(other) > size(own) and size(array_except(own, other)) = 0)"
    return grouped.selectExpr(
        f"explode(filter(tiles, own -> not {is_subsumed})) as nodes"
    )


def _find_similar_line_components(
    lines: DataFrame, likeness: LineSimilarity, max_lines: int
) -> DataFrame:
    """Return ``node, root`` component assignments for lines that have a near duplicate."""
    tiles = _bucket_tiles(
        materialize(
            find_shared_buckets(lines, likeness.band_keys, max_lines * likeness.bands)
        )
    )
    candidates = materialize(
        semi_join_by_row_number(
            lines, tiles.select(F.explode("nodes").alias("node")), "node"
        )
    )

    def verify_candidates(tile_nodes: DataFrame) -> DataFrame:
        by_tile = (
            tile_nodes.join(candidates, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return by_tile.mapInArrow(likeness.links, "node long, root long")

    # The same lines often share a bucket in several bands; deduplicate tiles to compare them only once.
    unique_tiles = _drop_subsumed_tiles(tiles).withColumn("tile", F.xxhash64("nodes"))
    roots = materialize(
        find_roots(
            verify_candidates(
                unique_tiles.select("tile", F.explode("nodes").alias("node"))
            )
        )
    )
    cross_tiles = materialize(_build_cross_block_tiles(tiles, roots))
    return (
        roots
        if cross_tiles.isEmpty()
        else find_roots(roots.union(verify_candidates(cross_tiles)))
    )


def remove_repeated_lines(
    docs: DataFrame, *, likeness: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, ``kept_lines`` (zero-based) and ``kept_text`` to ``docs``.

    Text is split on ``\\n``. Two lines are linked if they are equal, or if their character shingle sets
    meet the similarity threshold and share an LSH band. Only the first line of each connected component
    is kept, ordered by document id and line number. Blank lines are always kept, and lines shorter than
    a shingle match only exact duplicates.

    Null or empty text counts as one blank line and produces an empty ``kept_text``. Duplicate input rows
    are treated as the same document, not as copies of it. Long texts and lines are not truncated. Empty
    input produces empty output, and existing output columns are overwritten.
    """
    with text_workspace(docs.sparkSession) as workspace:
        lines = _distinct_lines(docs)
        eligible_lines = lines.filter(
            (F.substring("line", likeness.shingle_chars, 1) != "") & ~_is_blank("line")
        )
        roots = _find_similar_line_components(
            eligible_lines.select("node", "line"), likeness, lines.count()
        )
        first_seen = lines.select("node", "first")
        retained = first_seen.join(
            find_component_representatives(first_seen, roots), "node", "left_anti"
        ).select("first.*")
        retained_by_doc = workspace.keep(
            retained.groupBy("doc").agg(
                F.sort_array(F.collect_list("number")).alias("kept")
            )
        )
    result_col = temp_column_name()
    lines_col = temp_column_name()
    kept_lines = F.coalesce(F.col(result_col)["kept"], F.array())
    n_lines = F.size(lines_col)
    rebuilt_text = F.array_join(
        F.transform(kept_lines, lambda index: F.col(lines_col)[index]), "\n"
    )
    kept_text = F.when(F.size(kept_lines) == n_lines, text_or_empty()).otherwise(
        rebuilt_text
    )
    with_lines = join_results(docs, retained_by_doc, result_col).withColumn(
        lines_col, F.split(text_or_empty(), "\n")
    )
    return with_lines.withColumns(
        {"n_lines": n_lines, "kept_lines": kept_lines, "kept_text": kept_text}
    ).drop(result_col, lines_col)
