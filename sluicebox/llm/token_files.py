"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A directory contains parts in ascending ``doc_id`` order. Each part consists of three headerless little-endian files:

- ``NAME.tokens``: all token ids, as unsigned 16-bit integers if the vocabulary allows, otherwise 32-bit;
- ``NAME.offsets``: unsigned 64-bit offsets into ``.tokens`` for the start of each document and the end of the last;
- ``NAME.docs``: the signed 64-bit ``doc_id`` of each document.

The Parquet table ``manifest`` lists each part with its ``base``, the total token count of all preceding parts. It is
written last, and each task attempt uses unique file names, so output from failed or lost tasks is never read.
"""

import contextlib
import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluicebox.llm.tasks import (
    WorkerCachedBroadcast,
    iter_text_chunks,
    select_sanitized_text,
)
from sluicebox.llm.text_encoder import TextEncoder
from sluicebox.runtime import resolve_hadoop_path

FILE_KINDS = ("tokens", "offsets", "docs")
TOKENS_PER_READ = 2**21


def write_token_files(
    docs: DataFrame, directory: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize ``(doc_id long, text)`` with a ``tokenizers`` JSON file and write the ids to a new directory.

    Texts are range-partitioned by id in a single shuffle, then each partition is encoded and streamed to its part.
    ``end_id`` is appended to every text, so a null or empty text produces only that id. Null ids sort first. Rows with
    duplicate ids are all written, ordered by a hash of their text. Extra columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must fit 31 bits")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_id < 2**16 else "<u4"
    uri = _arrow_uri(spark, directory)
    encoder = WorkerCachedBroadcast(spark, lambda: TextEncoder(tokenizer_json, id_type))

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, 2**22)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        n_docs = 0
        n_null_ids = 0
        n_tokens = 0
        name, (fs, root) = (
            f"part-{partition_id:06d}-{uuid.uuid4().hex}",
            pyarrow.fs.FileSystem.from_uri(uri),
        )
        fs.create_dir(root)
        with contextlib.ExitStack() as stack:
            tokens_file, offsets_file, docs_file = (
                stack.enter_context(fs.open_output_stream(f"{root}/{name}.{kind}"))
                for kind in FILE_KINDS
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for chunk in itertools.chain([first_chunk], chunks):
                ids, lengths = encoder().encode(chunk["text"])
                tokens_file.write(np.insert(ids, np.cumsum(lengths), end_id))
                offsets_file.write((n_tokens + np.cumsum(lengths + 1)).astype("<u8"))
                docs_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
                n_docs, n_null_ids = (
                    n_docs + len(chunk),
                    n_null_ids + chunk["doc_id"].null_count,
                )
                n_tokens += len(ids) + len(chunk)
        counts = {"n_docs": n_docs, "n_unnamed": n_null_ids, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "name": name, "id_type": id_type, **counts}]
        )

    # Duplicate rows can be written in any order, so add the source partition id to let them span range partitions.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    input_df = select_sanitized_text(
        docs, F.col("doc_id").cast("long"), F.spark_partition_id().alias("origin")
    )
    parts = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_part,
            "part long, name string, id_type string, n_docs long, n_unnamed long, n_tokens long",
        )
    )
    base_offset = F.sum("n_tokens").over(
        Window.partitionBy("id_type").orderBy("part")
    ) - F.col("n_tokens")
    parts.withColumn("base", base_offset).write.parquet(f"{directory}/manifest")


def read_token_files(
    spark: SparkSession, directory: str, as_bytes: bool = False
) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, token_ids)`` row per document, where ``start`` is its global token offset.

    ``token_ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set. Files on a
    mounted file system are memory-mapped, and others are fetched with range reads.
    """
    uri = _arrow_uri(spark, directory)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(uri, part, as_bytes)

    manifest = spark.read.parquet(f"{directory}/manifest")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read_parts, schema)


def _arrow_uri(spark: SparkSession, directory: str) -> str:
    fs, path = resolve_hadoop_path(spark, directory)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _read_part(uri: str, part: dict, as_bytes: bool) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(fs, pyarrow.fs.LocalFileSystem)
        else fs.open_input_file
    )
    stem = f"{root}/{part['name']}"
    itemsize = np.dtype(part["id_type"]).itemsize
    with contextlib.ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(open_file(f"{stem}.{kind}")) for kind in FILE_KINDS
        )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        n_docs = part["n_docs"]
        if (len(doc_ids), len(offsets), tokens_file.size()) != (
            n_docs,
            n_docs + 1,
            part["n_tokens"] * itemsize,
        ):
            raise OSError(
                f"the files of {stem} do not have the sizes that the manifest lists"
            )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_READ)) + 1),
            n_docs,
        ]
        for start, stop in itertools.pairwise(boundaries):
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(int(batch_offsets[-1]) * itemsize),
                part["id_type"],
            ).astype("<i4")
            if as_bytes:
                buffers = [None, pa.py_buffer(batch_offsets * 4), pa.py_buffer(ids)]
                token_ids = pa.Array.from_buffers(
                    pa.large_binary(), stop - start, buffers
                ).cast(pa.binary())
            else:
                token_ids = pa.ListArray.from_arrays(batch_offsets, ids)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:stop],
                        mask=np.arange(start, stop) < part["n_unnamed"],
                    ),
                    "start": part["base"] + offsets[start:stop],
                    "n_tokens": np.diff(batch_offsets),
                    "token_ids": token_ids,
                }
            )
