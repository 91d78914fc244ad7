"""Read WARC files in parallel splits, verifying record boundaries by reachability from the start of each file.

A task cannot identify the first record in its split on its own, because a payload may contain arbitrary bytes,
including complete records. Instead, it emits every candidate record offset along with its successor's offset.
Only candidates reachable from offset 0 are valid records. Pointer jumping finds them in a logarithmic number
of steps, first within each split and then across splits using Spark joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bannerlake.llm.batches import Batches
from bannerlake.llm.warc_records import open_archive
from bannerlake.llm.working import ScratchTables

_SPLITS_PER_TASK = 32
_BATCH_BYTES = 8 << 20
_NODE_KEY = ["path", "offset"]
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's successor chain that is not in the sorted `offsets`."""
    successor_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _find_candidates(splits: Batches) -> Batches:
    """Yield each candidate record's `offset` and `jump`, the offset where its chain exits the split or breaks."""
    for path, start, stop in _iter_rows(splits):
        with open_archive(path) as archive:
            candidates = (
                (pos, archive.record_at(pos, with_block=False))
                for pos in archive.magic_offsets(start, stop)
            )
            edges = [(offset, record.end) for offset, record in candidates if record]
        if edges:
            offsets, successors = np.array(edges).T
            yield pa.record_batch(
                {
                    "path": [path] * len(edges),
                    "offset": offsets,
                    "jump": find_exit_offsets(offsets, successors),
                }
            )


def _find_reachable_offsets(
    files: DataFrame,
    candidates: DataFrame,
    max_chain_length: int,
    tables: ScratchTables,
) -> DataFrame:
    """Return the offsets reachable by jumps from the start of each file. Each iteration doubles the jump length."""
    jump_targets = candidates.select("path", F.col("jump").alias("offset")).distinct()
    starts = files.select("path", F.lit(0).cast("long").alias("offset"))
    # Force a sort-merge join: there is a candidate per record, but the files are so small Spark might broadcast them.
    nodes = jump_targets.union(starts).join(candidates.hint("merge"), _NODE_KEY, "left")
    nodes = nodes.withColumn("reached", F.col("offset") == 0)
    for iteration in range(max_chain_length.bit_length()):
        nodes = tables.store(f"jumps-{iteration}", nodes)
        newly_reached = nodes.where("reached and jump is not null").select(
            "path", F.col("jump").alias("offset")
        )
        next_jumps = nodes.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        advanced_nodes = (
            nodes.where("jump is not null")
            .join(next_jumps, ["path", "jump"])
            .drop("jump")
        )
        nodes = (
            advanced_nodes.withColumnRenamed("further", "jump")
            .unionByName(nodes.where("jump is null"))
            .unionByName(
                newly_reached.withColumn("reached", F.lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(*_NODE_KEY)
            .agg(F.max("jump").alias("jump"), F.bool_or("reached").alias("reached"))
        )
    return nodes.where("reached").select(*_NODE_KEY)


def _read_records(entries: Batches) -> Batches:
    """Read records from each verified boundary to the end of its split."""
    rows, buffered_bytes = [], 0
    for path, offset, stop in _iter_rows(entries):
        with open_archive(path) as archive:
            while offset < stop:
                if not (record := archive.record_at(offset)):
                    raise ValueError(
                        f"{path} is damaged: no whole WARC record begins at offset {offset}."
                    )
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (path, offset, record.fields, *record.head_and_payload()),
                        )
                    )
                )
                buffered_bytes += len(record.block) + record.end - offset
                offset = record.end
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, directory: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under `directory` in splits of `split_bytes`.

    Each row has the file `path`, the record's `offset`, its header `fields` keyed by lowercase name, the
    `http_head` if the block is an HTTP message, and the raw `payload`. Record-like data embedded in a payload
    is not treated as a record. A record may span multiple splits.

    Empty directories and files produce no rows. If a file's record chain breaks before EOF, an error is raised
    to avoid silent data loss. Files compressed as a whole rather than per record also raise an error.
    """
    tables = ScratchTables(spark, "warc-boundaries")
    listing = spark.read.load(
        directory,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files = listing.select("path", "length").where("length > 0")
    split_counts = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        count or 0
        for count in files.agg(F.sum(split_counts), F.max(split_counts)).first()
    )
    num_partitions = max(
        total_splits // _SPLITS_PER_TASK,
        min(total_splits, 2 * spark.sparkContext.defaultParallelism),
        1,
    )

    def build_read_ranges(offsets: DataFrame) -> DataFrame:
        stop = F.least(
            F.col("offset") - F.col("offset") % split_bytes + split_bytes,
            F.col("length"),
        )
        return offsets.select(*_NODE_KEY, stop.alias("stop")).repartition(
            num_partitions, *_NODE_KEY
        )

    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = build_read_ranges(files.withColumn("offset", F.explode(starts)))
    candidates = tables.store(
        "candidates",
        splits.mapInArrow(_find_candidates, "path string, offset long, jump long"),
    )
    boundaries = (
        _find_reachable_offsets(files, candidates, max_splits, tables)
        .join(files, "path")
        .where("offset < length")
    )
    return build_read_ranges(boundaries).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )
