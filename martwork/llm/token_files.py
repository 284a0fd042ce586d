"""Store a tokenized corpus as Arrow files of fixed-length sequences that a trainer can memory-map.

A corpus directory holds one ``.arrow`` file per block of documents and a Parquet ``manifest`` that
lists them in order. Each file is an Arrow record batch stream with the IPC file footer, so it
supports both sequential reads and random access by batch. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
- ``mask``: a fixed-size list that is false on padding, which only occurs in a file's last sequence;
- ``doc_ids`` and ``doc_offsets``: the documents that start in the sequence, and their offsets.

Each task attempt writes to a unique file name, and only files in the manifest are read, so executor
loss and speculative execution cannot corrupt or duplicate data.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwork.llm.blocks import BLOCK_BYTES, partition_into_sorted_blocks
from martwork.llm.tasks import Batches, map_batches
from martwork.llm.tokenizing import Document, encoder_for, broadcast_tokenizer
from martwork.session import parallelism
from martwork.sources.files import to_absolute_uri, join_path, write_and_read_back

SEQUENCES_PER_BATCH = 256

_MANIFEST = "manifest"
_FILE_SCHEMA = "block int, file string, n_tokens bigint, n_sequences bigint"


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = 2048,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and write each full text, followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the manifest: each file's name, sizes and ``first_token``, its global token offset.

    Null or empty text produces only the end id. Null ids sort first, ties are broken by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty
    manifest. Writing to the same directory again overwrites the manifest but does not delete old
    token files. Executors access ``corpus_dir`` through ``pyarrow.fs``.
    """
    spark = documents.sparkSession
    corpus_dir = to_absolute_uri(spark, corpus_dir)
    definition = broadcast_tokenizer(spark, tokenizer_file)

    def write_block(batches: Batches) -> Batches:
        first_batch = next(filter(len, batches), None)
        if first_batch is None:
            return
        block = first_batch["block"][:1]
        file_name = f"block-{block[0].as_py():06d}-{uuid.uuid4().hex}.arrow"
        encoder = encoder_for(definition.value)
        max_token_id = max(encoder.tokenizer.get_vocab_size() - 1, end_id, pad_id)
        id_dtype = np.promote_types(np.min_scalar_type(max_token_id), np.uint16)
        pad_matrix = np.full((SEQUENCES_PER_BATCH, sequence_length), pad_id, id_dtype)
        encoded = encoder.documents(chain([first_batch], batches), end_id)
        n_tokens = _write(
            join_path(corpus_dir, file_name), _pack_sequences(encoded, pad_matrix)
        )
        sizes = {
            "n_tokens": [n_tokens],
            "n_sequences": [-(-n_tokens // sequence_length)],
        }
        yield pa.record_batch({"block": block, "file": [file_name], **sizes})

    files = map_batches(
        partition_into_sorted_blocks(documents, block_bytes), write_block, _FILE_SCHEMA
    )
    # An unpartitioned window is safe here: one row per block, and the block count is bounded.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("block"))
    manifest = files.withColumn("first_token", cumulative_tokens - col("n_tokens"))
    return write_and_read_back(manifest, join_path(corpus_dir, _MANIFEST))


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents in a corpus directory as ``doc_id``, ``start`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents. ``token_ids`` is binary, encoded
    as little-endian unsigned 32-bit integers.
    """
    corpus_dir = to_absolute_uri(spark, corpus_dir)

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            with TokenFile(join_path(corpus_dir, entry["file"])) as file:
                for documents in filter(None, file.documents_by_batch()):
                    doc_ids, token_ids = zip(*documents, strict=True)
                    offsets = start + np.cumsum([0, *map(len, token_ids)])
                    start = offsets[-1]
                    token_bytes = pa.array(
                        [ids.astype("<u4").tobytes() for ids in token_ids], pa.binary()
                    )
                    columns = [pa.array(doc_ids, pa.int64()), offsets[:-1], token_bytes]
                    yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    manifest = spark.read.parquet(join_path(corpus_dir, _MANIFEST))
    repartitioned = manifest.repartitionById(parallelism(spark), "block")
    return map_batches(
        repartitioned, read_files, "doc_id bigint, start bigint, token_ids binary"
    )


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str) -> None:
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *error: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_rows + len(self._reader.get_batch(last_index))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and mask."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        sequence = self._reader.get_batch(batch_index).slice(row, 1)
        return sequence["input_ids"].flatten().to_numpy(), sequence["mask"].flatten()

    def documents_by_batch(self) -> Iterator[list[Document]]:
        """Yield lists of complete documents in order, reassembling any that span batches."""
        pending_id, pending_parts = None, []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            token_ids = (
                batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
            )
            rows = batch["doc_offsets"].value_parent_indices().to_numpy()
            offsets = batch["doc_offsets"].flatten().to_numpy()
            continuation, *first_parts = np.split(
                token_ids, rows * batch["input_ids"].type.list_size + offsets
            )
            pending_parts += [continuation] if len(continuation) else []
            completed = []
            for doc_id, first_part in zip(
                batch["doc_ids"].flatten().to_pylist(), first_parts, strict=True
            ):
                if pending_parts:
                    completed.append((pending_id, np.concatenate(pending_parts)))
                pending_id, pending_parts = doc_id, [first_part]
            yield completed
        yield [(pending_id, np.concatenate(pending_parts))]


def _pack_sequences(documents: Iterable[Document], pad_matrix: np.ndarray) -> Batches:
    """Pack documents into fixed-length sequences, filling one copy of ``pad_matrix`` per batch."""
    matrix = pad_matrix.copy()
    n_filled = 0
    doc_starts = {}
    for doc_id, token_ids in documents:
        doc_starts[n_filled] = doc_id
        while len(token_ids):
            chunk, token_ids = np.split(token_ids, [matrix.size - n_filled])
            matrix.reshape(-1)[n_filled : n_filled + len(chunk)] = chunk
            n_filled += len(chunk)
            if n_filled == matrix.size:
                yield _to_record_batch(matrix, n_filled, doc_starts)
                matrix = pad_matrix.copy()
                n_filled = 0
                doc_starts = {}
    if n_filled:
        yield _to_record_batch(matrix, n_filled, doc_starts)


def _to_record_batch(
    matrix: np.ndarray, n_filled: int, doc_starts: dict[int, int | None]
) -> pa.RecordBatch:
    sequence_length = matrix.shape[1]
    token_ids = matrix[: -(-n_filled // sequence_length)].reshape(-1)
    rows, offsets = np.divmod(np.fromiter(doc_starts, np.int64), sequence_length)
    list_offsets = pa.array(
        np.searchsorted(rows, np.arange(len(token_ids) // sequence_length + 1)),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(token_ids, sequence_length),
            "mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(token_ids)) < n_filled, sequence_length
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_starts.values(), "int64")
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, pa.array(offsets, "int32")
            ),
        }
    )


def _write(uri: str, batches: Batches) -> int:
    """Write one or more batches to an Arrow file and return the number of non-padding tokens."""
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    first_batch, n_tokens = next(batches), 0
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["mask"].flatten().true_count
    return n_tokens
