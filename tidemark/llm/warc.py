"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only emits each
*candidate* offset and the offset where its successor would start. The real records are those on the successor chain
from offset 0. Pointer jumping resolves that chain in a logarithmic number of steps, using NumPy within a split and
joins across splits.

Tasks open files through PyArrow, so archives can be stored on a shared filesystem, in HDFS or in an object store.
"""

import math
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.files import Folder
from tidemark.llm import warc_records as records
from tidemark.llm.corpus import null_to_empty
from tidemark.operators.skew import salted_join, get_shuffle_partitions
from tidemark.scratch import stage, stage_with_metric

CANDIDATES_SCHEMA = "path string, size bigint, start bigint, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "is_intact": pa.bool_(),
        "payload": pa.binary(),
    }
)
BATCH_BYTES = 1 << 22
SPLITS_PER_TASK = 16


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the rest as revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Null html is written as empty and a null url as ``about:blank``. Returns each file's ``path`` and
    ``n_records``.

    Each file is renamed into place once complete, and a retried task writes the same name, so an executor failure
    cannot lose or duplicate records. Other columns are ignored, and empty input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.find("*"):
        raise FileExistsError(f"{target.uri} is not empty")
    target.make("")
    payload = null_to_empty("html").cast("binary")
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    by_content = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = stage(
        by_content.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    output_rows = salted_join(rows, originals, ["content"], ["page_id"]).select(
        "page_id", "url", "payload", original_id
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return stage(
        output_rows.mapInArrow(
            partial(_write_file, target.uri, compress, date),
            "path string, n_records bigint",
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder, using ``RECORDS_SCHEMA``.

    Raises ``ValueError`` if a file's record chain breaks before the end of the file. With ``strict=False``, the
    records before the corruption are returned instead. Empty folders and files yield no records. ``split_bytes``
    does not affect the result.
    """
    files = spark.read.load(
        str(folder),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    split_starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    splits, n_splits = stage_with_metric(
        files.where("length > 0").select(
            "path", F.col("length").alias("size"), split_starts.alias("start")
        ),
        F.count("*"),
    )
    n_tasks = max(
        1, min(n_splits, get_shuffle_partitions(splits)), n_splits // SPLITS_PER_TASK
    )
    candidates, max_file_size = stage_with_metric(
        splits.repartition(n_tasks).mapInArrow(
            partial(_find_candidates, split_bytes), CANDIDATES_SCHEMA
        ),
        F.max("size"),
    )
    entries = _find_split_entry_offsets(
        candidates, math.ceil((max_file_size or 1) / split_bytes)
    )
    if strict:
        _validate_record_chains(splits, entries)
    split_entries = entries.select(
        "path",
        (F.col("offset") - F.col("offset") % split_bytes).alias("start"),
        "offset",
    )
    splits_to_read = candidates.join(split_entries, ["path", "start"]).select(
        "path", "offset", "offsets", "successors"
    )
    return splits_to_read.repartition(n_tasks).mapInArrow(
        partial(_read_records, split_bytes), from_arrow_schema(RECORDS_SCHEMA)
    )


def resolve_revisits(archive: DataFrame) -> DataFrame:
    """Build an index of ``read_warc`` records, resolving each revisit to the response it references.

    A revisit gets the response's payload size as ``payload_bytes`` and its page id as ``refers_to``. Both are null
    if the response is not in ``archive``.
    """
    index = stage(
        archive.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = index.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_id")
    )
    targets = responses.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = salted_join(
        index.where(is_revisit).drop("payload_bytes"),
        targets,
        ["refers_to_id"],
        ["path", "offset"],
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _find_split_entry_offsets(candidates: DataFrame, splits_per_file: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` offset of each split on the record chain from the start of its file."""
    all_edges = candidates.select(
        "path", F.inline(F.arrays_zip("offsets", "exits"))
    ).toDF("path", "offset", "exit")
    possible_entries = candidates.select(
        "path", F.explode(F.array_union("exits", F.array("start"))).alias("offset")
    )
    edges = all_edges.join(possible_entries, ["path", "offset"], "left_semi")
    edges = stage(
        edges.withColumns({"jump": F.col("exit"), "reached": F.col("offset") == 0})
    )
    for _ in range(math.ceil(math.log2(splits_per_file))):
        reached_offsets = edges.where("reached").selectExpr(
            "path", "jump AS offset", "true AS arrived"
        )
        next_jumps = edges.selectExpr("path", "offset AS jump", "jump AS onward")
        joined = edges.join(reached_offsets, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        edges = stage(
            joined.selectExpr(
                "path",
                "offset",
                "exit",
                "onward AS jump",
                "reached OR arrived IS TRUE AS reached",
            )
        )
    return edges.where("reached").select("path", "offset", "exit")


def _validate_record_chains(splits: DataFrame, entries: DataFrame) -> None:
    files = splits.where("start = 0")
    expected_offsets = files.select("path", "start").union(
        entries.select("path", "exit")
    )
    actual_offsets = entries.select("path", "offset").union(
        files.select("path", "size")
    )
    if missing := expected_offsets.subtract(actual_offsets).first():
        raise ValueError(f"{missing[0]} has no whole record at offset {missing[1]}")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a URI.

    Local paths are handled separately because Spark omits the percent-encoding that PyArrow expects in a URI.
    """
    return (
        (LocalFileSystem(), re.sub("^file:/+", "/", uri))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _write_file(
    folder: str, compress: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return
    filesystem, root = _resolve_uri(folder)
    filename = (
        f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}.open"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as out:
        for page_id, url, payload, original_id in chain([first_page], pages):
            record = records.encode_page_record(
                page_id, url, payload, date, original_id
            )
            out.write(
                zlib.compress(record, 1, records.GZIP_WBITS) if compress else record
            )
            n_records += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "n_records": [n_records]})


@contextmanager
def _open_prefetched_reader(
    uri: str, start: int, length: int
) -> Iterator[records.Reader]:
    """Yield a reader that prefetches the byte range in one request and falls back to the file for reads past it."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        size = file.size()
        prefetched = file.read_at(length, start)

        def read(offset: int, n_bytes: int) -> bytes:
            end = min(offset + n_bytes, size)
            if offset >= end or end <= start + len(prefetched):
                return prefetched[offset - start : end - start]
            return file.read_at(end - offset, offset)

        yield read


def _find_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, size, start in _iter_rows(batches):
        is_gzip = path.endswith(".gz")
        magic = records.GZIP_MAGIC if is_gzip else records.MAGIC
        find_successor = records.gzip_successor if is_gzip else records.plain_successor
        with _open_prefetched_reader(
            path, start, split_bytes + records.READ_BYTES
        ) as read:
            split_data = read(start, split_bytes + len(magic) - 1)
            magic_offsets = (
                start + match.start()
                for match in re.finditer(re.escape(magic), split_data)
            )
            edges = [
                (offset, end)
                for offset in magic_offsets
                if (end := find_successor(read, offset))
            ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
        tail_indices = _successor_indices(offsets, successors)
        while (tail_indices != tail_indices[tail_indices]).any():
            tail_indices = tail_indices[tail_indices]
        array_columns = {
            "offsets": [offsets],
            "successors": [successors],
            "exits": [successors[tail_indices]],
        }
        yield pa.record_batch(
            {"path": [path], "size": [size], "start": [start], **array_columns}
        )


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this split."""
    return np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )


def _read_records(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, entry_offset, *array_columns in _iter_rows(batches):
        offsets, successors = np.array(array_columns)
        reached = offsets == entry_offset
        jump = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            reached[jump[reached]] = True
            jump = jump[jump]
        rows, n_bytes = [], 0
        with _open_prefetched_reader(path, entry_offset, split_bytes) as read:
            for offset, end in zip(
                offsets[reached].tolist(), successors[reached].tolist()
            ):
                if n_bytes > BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)
                    rows, n_bytes = [], 0
                raw = read(offset, end - offset)
                raw = (
                    zlib.decompress(raw, records.GZIP_WBITS)
                    if path.endswith(".gz")
                    else raw
                )
                rows.append((path, offset, *records.decode_record(raw)))
                n_bytes += len(raw)
        yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)
