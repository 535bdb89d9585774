"""Hash buckets that split independently, so a table can grow without a full rewrite.

A table starts with ``first`` root buckets. Each level doubles the bucket count and continues the
numbering of the previous level, so every key maps to one bucket per level, each a child of the one
before. A key is stored in the first of these that hasn't split. A bucket has split if it is empty
and has a non-empty descendant. This can be inferred from the partitions alone, so there is no
separate bucket index to keep in sync.
"""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing scheme: a SQL hash expression (``hashed``) and root bucket count (``first``)."""

    hashed: str
    first: int

    def level(self, bucket: int) -> int:
        return (bucket // self.first + 1).bit_length() - 1

    def around(self, bucket: int) -> list[int]:
        """Return the bucket's ancestors, starting from the root."""
        counts = (self.first << level for level in range(self.level(bucket)))
        return [
            count - self.first + self._remainder(bucket) % count for count in counts
        ]

    def outermost(self, bucket: int) -> int:
        return self._remainder(bucket) % self.first

    def to_split(self, bucket: int, depth: int) -> set[int]:
        """Return the bucket and the descendants that must split to give ``2 ** depth`` buckets."""
        base = self.first << self.level(bucket)
        counts = (
            base << step for step in range(depth) if base << (step + 1) <= MAX_BUCKETS
        )
        return {
            count - self.first + remainder
            for count in counts
            for remainder in range(self._remainder(bucket), count, base)
        }

    def split_among(self, non_empty: Set[int]) -> set[int]:
        return {
            ancestor for bucket in non_empty for ancestor in self.around(bucket)
        } - non_empty

    def of_row(self, split_buckets: Set[int] = frozenset()) -> Column:
        """Return an expression for each row's bucket, given the buckets that have split."""

        def bucket_at(level: int) -> Column:
            count = self.first << level
            return F.expr(
                f"CAST({count - self.first} + pmod({self.hashed}, {count}) AS INT)"
            )

        max_level = max(map(self.level, split_buckets), default=-1) + 1
        bucket = bucket_at(max_level)
        for level in reversed(range(max_level)):
            has_split = bucket_at(level).isin(
                [b for b in split_buckets if self.level(b) == level]
            )
            bucket = F.when(has_split, bucket).otherwise(bucket_at(level))
        return bucket

    def _remainder(self, bucket: int) -> int:
        return bucket + self.first - (self.first << self.level(bucket))
