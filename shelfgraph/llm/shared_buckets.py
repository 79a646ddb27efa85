"""Filter out LSH band keys unique to one node (nearly all of them) before expanding keys into rows.

Keys are shuffled as packed arrays, one per partition of the key space. Within a batch, only the first
occurrence of a key goes to that key's partition. The duplicates are already known to be shared, so they
are spread across all partitions to keep a hot bucket from overloading a single task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfgraph.llm.batches import (
    flat_bytes,
    run_bounds,
    run_starts,
    mix64,
    rebatch_by_key,
)
from shelfgraph.plans.sizing import get_default_parallelism

_KEYS_PER_BATCH = 2**19
_FIELDS = {"bucket": np.int64, "node": np.int64, "shared": np.bool_}

BandingFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _in_duplicate_run(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def partition_bucket_keys(
    batches: Iterator[pa.RecordBatch], num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``bucket, node`` rows into arrays per partition (``part``). Each node's rows must be contiguous."""
    for batch in rebatch_by_key(batches, "node", _KEYS_PER_BATCH):
        bucket_order = batch["bucket"].to_numpy().argsort()
        bucket, node = (
            batch[name].to_numpy()[bucket_order] for name in ("bucket", "node")
        )
        is_first = run_starts(bucket)
        part = (mix64(np.where(is_first, bucket, node)) % num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )
        part_order = part.argsort(kind="stable")
        bounds = run_bounds(part[part_order])
        packed = [
            _pack_binary_array(values[part_order], bounds)
            for values in (bucket, node, _in_duplicate_run(is_first))
        ]
        yield pa.record_batch(
            [part[part_order[bounds[:-1]]].astype(np.int32), *packed],
            ["part", *_FIELDS],
        )


def _filter_shared_buckets(part: pa.Table) -> pa.Table:
    bucket, node, is_shared = (
        flat_bytes(part[name].combine_chunks())[0].view(dtype)
        for name, dtype in _FIELDS.items()
    )
    bucket_order = bucket.argsort()
    shared_indices = bucket_order[
        is_shared[bucket_order] | _in_duplicate_run(run_starts(bucket[bucket_order]))
    ]
    return pa.table({"bucket": bucket[shared_indices], "node": node[shared_indices]})


def find_shared_buckets(
    df: DataFrame, banding_fn: BandingFunction, estimated_keys: int
) -> DataFrame:
    """Apply ``banding_fn`` to ``df`` and return the ``bucket, node`` rows whose bucket is shared.

    ``estimated_keys`` is the approximate number of band keys produced, used to size the shuffle.
    """
    num_partitions = max(
        get_default_parallelism(df.sparkSession),
        math.ceil(estimated_keys / _KEYS_PER_BATCH),
    )
    schema = ", ".join(["part int", *(f"{name} binary" for name in _FIELDS)])
    packed_df = df.mapInArrow(
        lambda batches: partition_bucket_keys(banding_fn(batches), num_partitions),
        schema,
    )
    grouped = packed_df.repartitionById(num_partitions, "part").groupBy("part")
    return grouped.applyInArrow(_filter_shared_buckets, "bucket long, node long")
