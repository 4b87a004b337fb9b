"""Binary storage for token ids, with each document compressed independently using a shared zstandard dictionary.

Short documents compress poorly in isolation. A dictionary trained on the corpus's token id arrays improves the
compression ratio while preserving random access to documents. A store is a directory containing:

- `dictionary.zdict`: the compression dictionary.
- `shard-*.bin`: a header, then one checksummed zstandard frame of little-endian token ids per document.
- `shard-*.idx`: the same header, then one `INDEX_ENTRY` per document, sorted by ascending document id.
- `manifest.json`: the token dtype, end-of-document id, dictionary and tokenizer hashes, and ordered shard list.

The header is `MAGIC` followed by the dictionary's SHA-256. Each task attempt uses unique file names. The manifest is
written last and lists only shards from successful attempts, so partial output from a lost executor is never read.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_by_size,
    split_batches,
)
from cordonlens.llm.frames import CachedBroadcast, text_bytes
from cordonlens.llm.tokenizing import Encoder
from cordonlens.runtime import create_literal_df
from cordonlens.sources.paths import Location

MAGIC = b"TOKZSTD1"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
# Sentinel for a null document id in the index.
NULL_ID = -(1 << 63)
_HEADER_BYTES = len(MAGIC) + hashlib.sha256().digest_size
_BATCH_BYTES = 4 << 20
# Longer documents barely benefit from a dictionary, so they are excluded from the training sample.
_SHORT_TEXT_BYTES = 8 << 10
_SHARD_SCHEMA = "name string, first_id long, last_id long, documents long, tokens long"


@dataclass(frozen=True)
class Shard:
    """Metadata for a data and index file pair: base name, document id range, and document and token counts."""

    name: str
    first_id: int
    last_id: int
    documents: int
    tokens: int


@dataclass(frozen=True)
class ShardFiles:
    """Shard reader and writer for one store, holding all the state a task needs for shard I/O."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    def write(
        self,
        name: str,
        documents: Iterator[tuple[int, bytes]],
        target_bytes: int,
        level: int,
    ) -> Shard:
        """Write a shard until it reaches `target_bytes` or `documents` is exhausted. Requires at least one document."""
        compressor = zstandard.ZstdCompressor(
            level, self._zstd_dictionary(), write_checksum=True
        )
        filesystem = _files(self.folder)
        index = bytearray()
        offset = _HEADER_BYTES
        with filesystem.open_output_stream(
            f"{name}.bin", buffer_size=_BATCH_BYTES
        ) as stream:
            stream.write(self.header)
            for doc_id, ids in documents:
                size = stream.write(compressor.compress(ids))
                index += np.array(
                    (doc_id, offset, size, len(ids) // self.id_bytes), INDEX_ENTRY
                ).tobytes()
                offset += size
                if offset + len(index) >= target_bytes:
                    break
        with filesystem.open_output_stream(f"{name}.idx") as stream:
            stream.write(self.header + index)
        entries = np.frombuffer(index, INDEX_ENTRY)
        first_id, last_id = entries["doc_id"][[0, -1]].tolist()
        return Shard(
            name, first_id, last_id, len(entries), int(entries["n_tokens"].sum())
        )

    def index(self, name: str) -> np.ndarray:
        with self._open(f"{name}.idx") as file:
            return np.frombuffer(file.read(), INDEX_ENTRY)

    def read(self, name: str, entries: np.ndarray) -> np.ndarray:
        """Return the token ids for consecutive index entries using a single range read."""
        bounds = sizes_to_offsets(entries["size"]).tolist()
        with self._open(f"{name}.bin") as file:
            frames = memoryview(file.read_at(bounds[-1], int(entries["offset"][0])))
        decompressor = zstandard.ZstdDecompressor(self._zstd_dictionary())
        ids = b"".join(
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(bounds)
        )
        return np.frombuffer(ids, self.id_type)

    def _zstd_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def _open(self, name: str) -> pa.NativeFile:
        file = _files(self.folder).open_input_file(name)
        if file.read(_HEADER_BYTES) != self.header:
            file.close()
            raise ValueError(
                f"{name} was not written with the dictionary of {self.folder}"
            )
        return file


class TokenStore:
    """Reader for a committed store at an absolute local path or a PyArrow-supported URI (e.g. `hdfs://`, `s3://`)."""

    def __init__(self, folder: str):
        self._folder = folder
        with _files(folder).open_input_stream("manifest.json") as stream:
            self.manifest = json.loads(stream.read())
        self.shards = [Shard(**shard) for shard in self.manifest["shards"]]

    @cached_property
    def files(self) -> ShardFiles:
        with _files(self._folder).open_input_stream("dictionary.zdict") as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {self._folder} is not the one that its manifest names"
            )
        return ShardFiles(self._folder, self.manifest["id_type"], dictionary)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching `doc_id`, without using Spark or decompressing others."""
        for shard in self.shards:
            if shard.first_id <= doc_id <= shard.last_id:
                index = self.files.index(shard.name)
                position = np.searchsorted(index["doc_id"], doc_id)
                if index["doc_id"][position] == doc_id:
                    return self.files.read(shard.name, index[position : position + 1])
        raise KeyError(doc_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents as `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
        shard_files = self.files
        starts = sizes_to_offsets([shard.tokens for shard in self.shards])[:-1].tolist()
        names = [shard.name for shard in self.shards]
        shards = create_literal_df(
            spark, zip(names, starts, strict=True), "name string, start long"
        )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                index = shard_files.index(shard["name"])
                sizes = index["n_tokens"].astype(np.int64)
                token_offsets = shard["start"] + sizes_to_offsets(sizes)
                for chunk in chunk_by_size(sizes, _BATCH_BYTES // 4):
                    doc_ids = np.ascontiguousarray(index["doc_id"][chunk])
                    ids = (
                        shard_files.read(shard["name"], index[chunk])
                        .astype("<u4")
                        .view(np.uint8)
                    )
                    columns = {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID),
                        "start": token_offsets[chunk],
                    }
                    yield pa.record_batch(
                        columns
                        | {
                            "n_tokens": sizes[chunk],
                            "ids": to_binary_array(
                                ids, 4 * sizes_to_offsets(sizes[chunk])
                            ),
                        }
                    )

        partitioned_shards = shards.repartitionByRange(max(1, len(names)), "start")
        return partitioned_shards.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 128 << 20,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2000,
    level: int = 3,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write a store sorted by ascending document id.

    `folder` must be accessible to all executors and must not already contain a store. The tokenizer file is read only
    on the driver. The dictionary is trained on at most `dictionary_samples` short documents.

    Null or empty text is stored as just `end_id`. Duplicate rows are preserved, rows with the same id are ordered by
    text, and null ids sort first. Empty input produces a store with no shards.
    """
    folder = Location(docs.sparkSession, folder).uri
    filesystem = _files(folder)
    if filesystem.get_file_info("manifest.json").is_file:
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)
    id_type = "<u2" if max(encoder.largest_id(), end_id) < 1 << 16 else "<u4"
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID))
    texts = docs.select(doc_id.alias("doc_id"), text_bytes(text_col).alias("text"))

    samples = _tokenize_and_serialize(
        _sample_short_documents(texts, dictionary_samples).to_batches(),
        encoder,
        end_id,
        id_type,
    )
    dictionary = _train_dictionary([ids for _, ids in samples], dictionary_bytes, level)
    shard_files = ShardFiles(folder, id_type, dictionary)
    filesystem.base_fs.create_dir(filesystem.base_path)
    with filesystem.open_output_stream("dictionary.zdict") as stream:
        stream.write(dictionary)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_and_serialize(
            batches, broadcast_encoder.value, end_id, id_type
        )
        for shard_number, first_document in enumerate(documents):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_number:05d}-{uuid.uuid4().hex[:12]}"
            shard = shard_files.write(
                name, chain([first_document], documents), shard_bytes, level
            )
            yield pa.RecordBatch.from_pylist([asdict(shard)])

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(write_shards, _SHARD_SCHEMA).collect()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shards": [shard.asDict() for shard in sorted(shards)],
    }
    temp_path = f"manifest-{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(json.dumps(manifest, indent=1).encode())
    filesystem.move(temp_path, "manifest.json")
    return TokenStore(folder)


def _files(folder: str) -> fs.SubTreeFileSystem:
    # Hadoop uses the s3a:// scheme, but PyArrow expects s3://.
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def _tokenize_and_serialize(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, id_type: str
) -> Iterator[tuple[int, bytes]]:
    end_token_bytes = np.array(end_id, id_type).tobytes()
    for batch in split_batches(batches, _BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = ids.astype(id_type)
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            yield doc_id, ids[start:stop].tobytes() + end_token_bytes


def _sample_short_documents(texts: DataFrame, sample_size: int) -> pa.Table:
    """Return a deterministic sample of short documents, prefiltering by hash before sorting to limit data transfer."""
    id_hash = F.xxhash64("doc_id")
    candidates = texts.where(
        F.pmod(id_hash, F.lit(max(1, texts.count() // (2 * sample_size)))) == 0
    )
    return (
        candidates.where(F.length("text") <= _SHORT_TEXT_BYTES)
        .orderBy(id_hash, "text")
        .limit(sample_size)
        .toArrow()
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw sample bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]
