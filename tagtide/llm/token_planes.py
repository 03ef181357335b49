"""Store a tokenized corpus as compressed bit or byte planes, with a chunk index for random access.

    <folder>/shards/*.planes   consecutive chunks of token ids (see ``plane_format``)
    <folder>/index.parquet     one row per chunk: file, byte range and documents that start in it

A shard is a range of document ids that one task encodes and packs as a stream. All of its chunks
except the last contain the same number of token ids. Each task attempt writes its own file and the
index references only successful attempts, so a lost executor cannot corrupt the output.
"""

import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.execution import broadcast_if_small, materialize
from tagtide.llm.plane_format import BIT_PLANES, BYTE_PLANES, pack_chunk, read_chunk
from tagtide.llm.tables import select_with_document_keys
from tagtide.llm.tokenizer import Encoder, broadcast_vocabulary
from tagtide.sources.files import Location

INDEX_DDL = (
    "shard int, file string, byte_offset bigint, byte_length bigint, start bigint, n_ids bigint, "
    "documents array<struct<doc_id: bigint, offset: bigint, n_tokens: bigint>>"
)

# Target number of chunks decoded by each read task.
CHUNKS_PER_TASK = 1024


def write_token_planes(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    eos_id: int,
    block_ids: int = 1 << 16,
    plane_bits: int = BYTE_PLANES,
    level: int = 1,
) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into a new folder in id order; return the chunk index.

    Each text is encoded in full and followed by ``eos_id``; long texts span several chunks. A null
    or empty text is stored as ``eos_id`` alone. Duplicate rows are preserved. Rows with the same id
    are ordered by text hash, and null ids sort last. Empty input produces an empty index. ``level``
    is the zstandard compression level. Extra columns are ignored regardless of their names.
    """
    if plane_bits not in (BIT_PLANES, BYTE_PLANES) or block_ids < 1:
        raise ValueError(
            "Planes hold 1 or 8 bits of each id, and a block at least one id."
        )
    spark = documents.sparkSession
    root = Location(spark, folder)
    if (root / "index.parquet" / "_SUCCESS").exists():
        raise FileExistsError(f"{folder} already holds a tokenized corpus.")
    (root / "shards").make_folder()
    uri = root.qualified()
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_DDL))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        file_name = f"shards/{shard:06}-{uuid.uuid4().hex}.planes"
        fs, path = _resolve_filesystem(uri)
        encoded = _encode_batches(batches, Encoder(vocabulary.value), eos_id)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for blocks in batched(_split_into_blocks(encoded, block_ids), 64):
                entries = []
                for ids, entry in blocks:
                    location = {
                        "shard": shard,
                        "file": file_name,
                        "byte_offset": file.tell(),
                    }
                    length = file.write(pack_chunk(ids, plane_bits, level))
                    entries.append(entry | location | {"byte_length": length})
                yield pa.RecordBatch.from_pylist(entries, schema)

    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
    ordered = (
        select_with_document_keys(documents, "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    chunks = materialize(ordered.mapInArrow(write_shard, INDEX_DDL))
    _with_global_offsets(chunks).write.parquet(str(root / "index.parquet"), "overwrite")
    return read_chunk_index(spark, folder)


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_DDL).parquet(f"{folder}/index.parquet")


def read_token_planes(
    chunks: DataFrame, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode the documents that start in ``chunks``, any subset of the folder's chunk index.

    Returns doc_id, start (the global token offset), n_tokens, ids_crc32 (computed over the ids as
    little-endian 32-bit integers) and, optionally, the ids. Only the required chunks are read.
    """
    spark = chunks.sparkSession
    ddl = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ddl += ", ids array<int>" if with_ids else ""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    uri = Location(spark, folder).qualified()

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                for records in batched(_decode_documents(file, file_entries), 1024):
                    yield pa.RecordBatch.from_pylist(list(records), schema)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, chunks.count() // CHUNKS_PER_TASK
    )
    ordered = chunks.repartitionByRange(num_partitions, "start").sortWithinPartitions(
        "start"
    )
    return ordered.mapInArrow(read_documents, ddl)


def _with_global_offsets(chunks: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset. The unpartitioned window has only one row per shard."""
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_offsets = broadcast_if_small(
        materialize(sizes.select("shard", offset.alias("before")))
    )
    joined = chunks.join(shard_offsets, "shard").withColumn(
        "start", F.col("start") + F.col("before")
    )
    return joined.drop("before")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple]:
    """Yield the concatenated token ids and (doc_id, length) pairs for each slice of documents."""
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for ids, offsets in encoder.encode(batch["text"]):
            lengths = (np.diff(offsets) + 1).tolist()
            yield np.insert(ids, offsets[1:], eos_id), zip(
                islice(doc_ids, len(lengths)), lengths
            )


def _split_into_blocks(
    encoded: Iterable[tuple], block_size: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Split the token id stream into blocks, each paired with a partial index row."""
    docs_by_block = defaultdict(list)
    buffer, offset, block_index = np.empty(0, np.uint32), 0, 0

    def make_block(ids: np.ndarray) -> tuple[np.ndarray, dict]:
        return ids, {
            "start": block_index * block_size,
            "n_ids": len(ids),
            "documents": docs_by_block.pop(block_index, []),
        }

    for ids, documents in encoded:
        for doc_id, length in documents:
            docs_by_block[offset // block_size].append(
                (doc_id, offset % block_size, length)
            )
            offset += length
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_size:
            yield make_block(buffer[:block_size])
            buffer, block_index = buffer[block_size:], block_index + 1
    if len(buffer):
        yield make_block(buffer)


def _decode_documents(file: BinaryIO, entries: Iterable[dict]) -> Iterator[dict]:
    """Yield the documents that start in the given chunks, reading later chunks as needed."""
    chunk, chunk_offset = None, None
    for entry in filter(itemgetter("documents"), entries):
        if chunk_offset != entry["byte_offset"]:
            chunk_offset = file.seek(entry["byte_offset"])
            chunk = read_chunk(file)
        for document in entry["documents"]:
            parts = [chunk[document["offset"] :][: document["n_tokens"]]]
            remaining = document["n_tokens"] - len(parts[0])
            while remaining > 0:
                chunk_offset = file.tell()
                chunk = read_chunk(file)
                parts.append(chunk[:remaining])
                remaining -= len(chunk)
            ids = np.concatenate(parts, dtype="<u4")
            yield {
                "doc_id": document["doc_id"],
                "start": entry["start"] + document["offset"],
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
                "ids": ids.view("<i4"),
            }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI on a local mount, HDFS, S3 or GCS."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
