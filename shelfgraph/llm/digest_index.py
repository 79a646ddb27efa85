"""A memory-mapped lookup table for executors, indexed by sorted 64-bit digests and verified by full key.

Spark range-partitions the entries by digest and writes one shard per range. A shard file contains the
entry count, a fixed-width ``digest, offset`` record per entry in digest order, and then one line per
entry with its hex-encoded key and its value. Workers on the same machine share the mapped pages and
read only those that a binary search visits.
"""

import math
import mmap
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.batches import byte_sizes, sizes_to_offsets
from shelfgraph.plans.scratch import scratch_folder

ENTRIES_PER_SHARD = 1_000_000

_DIGEST_DIGITS, _OFFSET_DIGITS = 16, 10
_RECORD_BYTES = _DIGEST_DIGITS + _OFFSET_DIGITS + 1

# Must match the seed of Spark's xxhash64.
_SEED = 42


def estimate_index_bytes(entries: DataFrame) -> int:
    """Estimate the size in bytes of an index over the ``key, value`` entries."""
    entry_bytes = (
        _RECORD_BYTES + 2 * F.octet_length("key") + F.octet_length("value") + 2
    )
    return entries.agg(F.sum(entry_bytes)).first()[0] or 0


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        shard = pa.concat_batches(buffered)
        offsets = (
            sizes_to_offsets(byte_sizes(shard["entry"]) + 1)
            + (len(shard) + 1) * _RECORD_BYTES
        )
        records = (
            f"{digest}{offset:0{_OFFSET_DIGITS}x}"
            for digest, offset in zip(shard["digest"].to_pylist(), offsets)
        )
        yield pa.record_batch(
            {"line": [f"{len(shard):0{_RECORD_BYTES - 1}x}", *records]}
        )
        yield pa.record_batch({"line": shard["entry"]})


def _probe_shard(
    path: str, digests: np.ndarray, keys: list[bytes]
) -> Iterator[tuple[int, bytes]]:
    """Yield the position in ``keys`` and the value of each key found in the shard. ``digests`` must be sorted."""
    with open(path, "rb") as file:
        mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    records = np.frombuffer(
        mapped, digests.dtype, int(mapped[:_RECORD_BYTES], 16), _RECORD_BYTES
    )
    first, last = digests.searchsorted([records[0][:_DIGEST_DIGITS], records[-1]])
    lower = records.searchsorted(digests[first:last])
    upper = records.searchsorted(
        np.strings.add(digests[first:last], b"~").astype(digests.dtype)
    )
    for hit in np.flatnonzero(upper > lower):
        for record in records[lower[hit] : upper[hit]]:
            mapped.seek(int(record[_DIGEST_DIGITS:], 16))
            stored_key, _, value = mapped.readline()[:-1].partition(b"\t")
            if bytes.fromhex(stored_key.decode()) == keys[first + hit]:
                yield first + hit, value


def _values_of(distinct: pa.Array, shards: list[str], spare_bits: int) -> pa.Array:
    hashes = (
        xxhash.xxh64_intdigest(key, _SEED) >> spare_bits
        for key in distinct.cast(pa.binary()).to_pylist()
    )
    digests = np.array(
        [f"{digest:0{_DIGEST_DIGITS}x}" for digest in hashes], f"S{_RECORD_BYTES}"
    )
    order = digests.argsort()
    values = [None] * len(distinct)
    digests = digests[order]
    keys = distinct.take(order).cast(pa.binary()).to_pylist()
    for shard in shards:
        for position, value in _probe_shard(SparkFiles.get(shard), digests, keys):
            values[order[position]] = value
    return pa.array(values, pa.string())


class DigestIndex:
    """An index over materialized ``key, value`` entries with unique keys and single-line values.

    Every executor downloads the entire index, so check :func:`estimate_index_bytes` first. Lowering
    ``digest_bits`` causes more hash collisions, which adds comparisons but does not change results.
    """

    def __init__(
        self,
        entries: DataFrame,
        *,
        per_shard: int = ENTRIES_PER_SHARD,
        digest_bits: int = 64,
    ) -> None:
        spark = entries.sparkSession
        spare_bits = 64 - digest_bits
        digest = F.shiftrightunsigned(F.xxhash64("key"), spare_bits)
        lines = entries.select(
            F.lpad(F.lower(F.hex(digest)), _DIGEST_DIGITS, "0").alias("digest"),
            F.concat_ws("\t", F.hex("key"), "value").alias("entry"),
        )
        partitioned = lines.repartitionByRange(
            max(math.ceil(entries.count() / per_shard), 1), "digest"
        )
        serialized = partitioned.sortWithinPartitions("digest").mapInArrow(
            _serialize_shard, "line string"
        )
        # Executors that start later fetch every added file, so the shards must outlive any workspace.
        index_dir = scratch_folder(spark, "indexes")
        serialized.write.option("maxRecordsPerFile", 0).text(
            index_dir, compression="none"
        )
        non_empty_files = (
            spark.read.format("binaryFile").load(index_dir).filter("length > 0")
        )
        shards = [
            name for (name,) in non_empty_files.select("_metadata.file_name").collect()
        ]
        for name in shards:
            spark.sparkContext.addFile(f"{index_dir}/{name}")
        self._values_of = partial(_values_of, shards=shards, spare_bits=spare_bits)

    def lookup(self, key_lists: Column) -> Column:
        """Map an array of keys to an array of values, with null for missing keys."""
        lookup_values = self._values_of

        @F.arrow_udf("array<string>")
        def probe(lists: pa.Array) -> pa.Array:
            encoded = lists.flatten().dictionary_encode()
            offsets = sizes_to_offsets(pc.list_value_length(lists))
            return pa.ListArray.from_arrays(
                offsets, lookup_values(encoded.dictionary).take(encoded.indices)
            )

        return probe(key_lists)
