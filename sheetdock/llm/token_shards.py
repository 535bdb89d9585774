"""Stores a tokenized corpus in shards that can be queried without decoding.

Documents are range-partitioned by id or another column, and the shards preserve that order. Each
shard is one file under ``shards``, in the format described in :mod:`sheetdock.llm.wavelet`. The
``manifest`` table records each shard's start position in the corpus. Both are committed by Spark's
built-in writer, so executor loss leaves no partial files and any file system is supported.

Null text is treated as empty and encodes to just the end token. Null ids sort last. Rows with
duplicate ids are all written, ordered by text hash. A document never spans shards. Texts are never
truncated, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    lengths_to_offsets,
    texts_to_bytes,
    hash_words,
    chunk_batches,
    split_words,
    bytes_to_texts,
)
from sheetdock.llm.columns import doc_id, text_or_empty
from sheetdock.llm.steps import STEP_SPARK_CONF, Steps, sum_column, write_table
from sheetdock.llm.vocabularies import Vocabulary
from sheetdock.llm.wavelet import MAGIC_BYTES, Shard, WaveletMatrix
from sheetdock.session import session_settings

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 1 << 11
PUNCTUATION = b".,:;!?#$%&*)"
# Larger tasks get a higher hit rate from the word cache.
TASK_BYTES = 128 << 20


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each ``PUNCTUATION`` character that follows an ASCII letter."""
    data, bounds = texts_to_bytes(texts)
    is_letter = (data | 32) - ord("a") < 26
    word_ends = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != ord(" "))) + 1
    )
    punct_positions = word_ends[np.isin(data[word_ends], list(PUNCTUATION))]
    return bytes_to_texts(
        np.insert(data, punct_positions, ord(" ")),
        bounds + np.searchsorted(punct_positions, bounds),
    )


class _CachedWordEncoder:
    """Caches token ids per distinct word, for tokenizers whose tokens never span words."""

    def __init__(self, vocabulary: Vocabulary):
        self.encode = vocabulary.encoder()
        self.encode_bare = vocabulary.encoder(bare=True)
        self.forget()

    def forget(self) -> None:
        """Reset the cache. ``hashes`` is sorted, parallels ``entries`` and ends with a sentinel."""
        self.words, self.ids = pa.array([""], pa.large_string()), pa.array(
            [[]], TOKEN_IDS_TYPE
        )
        self.hashes, self.entries = ~np.zeros(1, np.uint64), np.zeros(1, np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping normalisation and pre-tokenization for ASCII alphabetic ones.

        Those steps cost more than the model itself, and such words need neither.
        """
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        ids = self.encode(words.filter(~is_alpha).to_pylist())
        ids += self.encode_bare(pc.ascii_lower(words.filter(is_alpha)).to_pylist())
        return pa.array(ids, TOKEN_IDS_TYPE).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, verifying hash matches and inserting any misses."""
        hashes = hash_words(distinct_words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        entries = np.empty(len(distinct_words), np.int64)
        entries[order] = self.entries[positions]
        is_new = pc.not_equal(self.words.take(entries), distinct_words).to_numpy(
            zero_copy_only=False
        )
        new_indices = order[is_new[order]]
        positions = positions[is_new[order]]
        entries[new_indices] = len(self.words) + np.arange(len(new_indices))
        self.hashes = np.insert(self.hashes, positions, hashes[new_indices])
        self.entries = np.insert(self.entries, positions, entries[new_indices])
        new_words = distinct_words.take(new_indices)
        chunks = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(new_indices), WORDS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._ids_of, chunks)])
        self.words = pa.concat_arrays([self.words, new_words])
        return entries

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        words, bounds = split_words(_separate_punctuation(texts))
        dict_encoded = words.dictionary_encode()
        entries = self._entries_of(dict_encoded.dictionary)
        ids_per_word = self.ids.take(entries).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(bounds), ids_per_word.values
        )


@dataclass(frozen=True)
class Encoding:
    """Configuration for encoding texts as token ids.

    ``by_word`` enables per-word caching for tokenizers that drop whitespace, lowercase ASCII
    letters and encode each word independently of other words and trailing punctuation. It produces
    the same ids several times faster, and is rejected for incompatible tokenizers.
    """

    vocabulary: Vocabulary
    end_id: int
    by_word: bool = False

    def check(self) -> None:
        if self.by_word:
            probe = [" It's  a\tProbe,\r\nof 12 words?!\x0b.\x0cÉté "]
            if self.encoder()(pa.array(probe)).to_pylist() != self.vocabulary.encoder()(
                probe
            ):
                raise ValueError("This tokenizer doesn't encode words one by one.")

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        if self.by_word:
            return _CachedWordEncoder(self.vocabulary)
        encode = self.vocabulary.encoder()
        return lambda texts: pa.array(
            [encode([text.as_py()])[0] for text in texts], TOKEN_IDS_TYPE
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId() << 32
    doc_ids, lengths, token_ids, encode = [], [], [], None

    def serialize_shard() -> pa.RecordBatch:
        tokens = WaveletMatrix.of(np.concatenate(token_ids))
        shard = Shard(
            shard_id,
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )
        return pa.record_batch({"content": [shard.to_bytes()]})

    for chunk in chunk_batches(batches, "text", min(shard_tokens, 2 << 20)):
        encode = encode or encoding.encoder()
        encoded = encode(chunk["text"])
        bounds = encoded.offsets.to_numpy()
        doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
        lengths.append(np.diff(bounds) + 1)
        token_ids.append(
            np.insert(encoded.values.to_numpy(), bounds[1:], encoding.end_id)
        )
        if sum(map(len, token_ids)) >= shard_tokens:
            yield serialize_shard()
            doc_ids, lengths, token_ids, shard_id = [], [], [], shard_id + 1
    if token_ids:
        yield serialize_shard()


def _read_shard_documents(shard: Shard, with_ids: bool) -> dict:
    token_ids = shard.tokens.decode()
    columns = {
        "doc_id": shard.doc_ids,
        "start": shard.bounds[:-1],
        "n_tokens": np.diff(shard.bounds),
        "ids_crc32": np.array(
            [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(token_ids, shard.bounds[1:-1])
            ]
        ),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            shard.bounds.astype(np.int32), token_ids.astype(np.int64)
        )
    return columns


def _count_shard_tokens(shard: Shard, token_ids: Sequence[int]) -> dict:
    end = np.array([len(shard.tokens)])
    counts = [shard.tokens.rank(token_id, end)[0] for token_id in token_ids]
    return {"token_id": np.array(token_ids, np.int64), "n": np.array(counts, np.int64)}


def _find_token_occurrences(shard: Shard, token_id: int) -> dict:
    positions = shard.tokens.occurrences(token_id)
    doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
    offsets = positions - shard.bounds[doc_indices]
    return {
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": offsets,
        "position": positions,
    }


def _read_tokens_at(shard: Shard, offsets: dict[int, list[int]]) -> dict:
    positions = np.array(offsets.get(shard.number, []), np.int64)
    return {
        "position": positions,
        "token_id": shard.tokens.access(positions).astype(np.int64),
    }


def _query_shards(
    batches: Iterator[pa.RecordBatch], question: Callable[[Shard], dict]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            shard = Shard.from_bytes(content.as_buffer())
            result = pa.record_batch(question(shard))
            yield result.append_column(
                "shard", pa.array(np.full(result.num_rows, shard.number))
            )


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoding: Encoding,
        path: str,
        shard_tokens: int = 1 << 22,
        order_by: str | None = None,
    ) -> TokenShards:
        """Tokenize ``docs`` into the new directory ``path``, at about ``shard_tokens`` per file.

        Documents are sorted by the ``order_by`` column, if given, and then by id.
        """
        encoding.check()
        shards = cls(docs.sparkSession, path)
        columns = [doc_id().alias("doc_id"), text_or_empty().alias("text")]
        sort_cols = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        if order_by:
            columns = [*columns, F.col(order_by).alias("place")]
            sort_cols = ["place", *sort_cols]
        texts = docs.select(*columns)
        build_shards = partial(
            _build_shards, encoding=encoding, shard_tokens=shard_tokens
        )
        n_cores = shards.spark.sparkContext.defaultParallelism
        tasks_per_core = 1 + sum_column(texts, F.octet_length("text")) // (
            n_cores * TASK_BYTES
        )
        files = texts.repartitionByRange(
            tasks_per_core * n_cores, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        files = files.mapInArrow(build_shards, "content binary").select(
            F.col("content").cast("string")
        )
        with session_settings(shards.spark, STEP_SPARK_CONF):
            # The text writer emits each value's bytes unchanged and appends the trailing newline.
            files.write.option("maxRecordsPerFile", 1).text(
                f"{path}/shards", compression="none"
            )
        shards._write_manifest()
        return shards

    def _files(self, paths: list[str] | None = None) -> DataFrame:
        return self.spark.read.format("binaryFile").load(paths or f"{self.path}/shards")

    def _write_manifest(self) -> None:
        def parse_header_field(index: int) -> Column:
            field = F.substring("content", len(MAGIC_BYTES) + 8 * index + 1, 8)
            return F.conv(F.hex(field), 16, 10).cast("long")

        headers = self._files().select(
            F.substring_index("path", "/", -1).alias("file_name"),
            parse_header_field(0).alias("shard"),
            parse_header_field(1).alias("shard_tokens"),
        )
        with Steps(self.spark) as tables:
            manifest = tables.running_total(
                tables.store(headers), "shard_tokens", ["shard"]
            )
            manifest = manifest.withColumn(
                "shard_start", F.col("total") - F.col("shard_tokens")
            )
            write_table(manifest.drop("total"), f"{self.path}/manifest")

    def manifest(self) -> DataFrame:
        """Return ``file_name``, ``shard``, ``shard_tokens`` and ``shard_start`` for each shard."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def _ask(
        self,
        question: Callable[[Shard], dict],
        schema: str,
        position: str | None = None,
        files: DataFrame | None = None,
    ) -> DataFrame:
        """Run a query on each shard and convert the ``position`` column to corpus-wide offsets."""
        contents = (self._files() if files is None else files).select("content")
        results = contents.mapInArrow(
            partial(_query_shards, question=question), f"{schema}, shard bigint"
        )
        if position:
            results = results.join(
                self.manifest().select("shard", "shard_start"), "shard"
            )
            results = results.withColumn(
                position, F.col(position) + F.col("shard_start")
            )
        return results.drop("shard", "shard_start")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` for each document.

        The checksum covers the token ids, including the end id, as little-endian 32-bit integers.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        schema += ", ids array<bigint>" if with_ids else ""
        return self._ask(
            partial(_read_shard_documents, with_ids=with_ids), schema, "start"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` for each ``token_id``."""
        query = partial(_count_shard_tokens, token_ids=sorted(set(token_ids)))
        shard_counts = self._ask(query, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, in-document ``offset`` and corpus ``position`` for each occurrence."""
        query = partial(_find_token_occurrences, token_id=token_id)
        return self._ask(
            query, "doc_id bigint, offset bigint, position bigint", "position"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each valid ``position``, reading only the matching shards."""
        start = F.col("shard_start")
        end = F.col("shard_start") + F.col("shard_tokens")
        positions_in_shard = F.filter(
            F.lit(list(positions)).cast("array<bigint>"),
            lambda p: (p >= start) & (p < end),
        )
        matching_shards = self.manifest().withColumn(
            "offsets", F.transform(positions_in_shard, lambda p: p - start)
        )
        matching_shards = matching_shards.where(F.size("offsets") > 0).collect()
        paths = [f"{self.path}/shards/{row.file_name}" for row in matching_shards]
        files = self._files(paths) if paths else self._files().limit(0)
        query = partial(
            _read_tokens_at, offsets={row.shard: row.offsets for row in matching_shards}
        )
        return self._ask(query, "position bigint, token_id bigint", "position", files)
