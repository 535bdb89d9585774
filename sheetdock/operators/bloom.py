"""A Bloom filter stored as a small table, used to prune rows at scan time, before any shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key maps to one block and sets one bit in each of that block's 64-bit words.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
# Caps the broadcast bitset at 64 MB.
_MAX_BLOCKS = 1 << 20


def _with_hash_columns(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    block_sql = f"pmod(xxhash64({key}), {n_blocks})"
    bits_sql = f"xxhash64({key}, 0)"
    return df.selectExpr("*", f"{block_sql} AS _block", f"{bits_sql} AS _bits")


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter with one row per block, probed with a single broadcast join.

    At 16 bits per key, the false positive rate is about 0.1%. The filter size is capped, so the
    rate rises beyond 33 million keys, reaching 15% at 100 million. There are no false negatives.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, n_keys: int, bits_per_key: int = 16
    ) -> BloomFilter:
        n_blocks = min(
            math.ceil(max(n_keys, 1) * bits_per_key / (64 * len(_WORD_COLUMNS))),
            _MAX_BLOCKS,
        )
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(i)}) AS {word}")
            for i, word in enumerate(_WORD_COLUMNS)
        )
        return cls(
            _with_hash_columns(df.select(key), key, n_blocks)
            .groupBy("_block")
            .agg(*word_aggs),
            n_blocks,
        )

    def sieve(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose ``key`` may be in the filter. Its type must match the filter's key."""
        all_bits_set = " AND ".join(
            f"{word} & {_bit_mask_sql(i)} != 0" for i, word in enumerate(_WORD_COLUMNS)
        )
        joined = _with_hash_columns(df, key, self.n_blocks).join(
            F.broadcast(self.blocks), "_block"
        )
        return joined.where(all_bits_set).drop("_block", "_bits", *_WORD_COLUMNS)
