"""Reproducible random samples and splits of an exact size, without a full sort or shuffle."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 8


class RandomOrder:
    """An ordering of a DataFrame's rows by a seeded hash of their unique, non-null key.

    Any range of ranks in this order is a uniform sample without replacement, and is independent of partitioning. A
    histogram of the leading hash bits locates the bucket that contains a rank. That bucket is subdivided by the next
    bits until the rank falls within its first `sorted_rows` rows, which caps the number of rows sorted. `rows` is
    scanned once per histogram and once per requested rank.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], seed: int, sorted_rows: int = 1 << 15
    ):
        self._rows, self._sorted_rows = rows, sorted_rows
        self._hash = F.xxhash64(F.lit(seed), *key)
        self._place = F.struct(self._hash.alias("hash"), *key)
        self._histogram = self._count_buckets(rows, _BUCKET_BITS)

    def __len__(self) -> int:
        return sum(size for _, size in self._histogram)

    def among_first(self, n: int) -> Column:
        """Return a predicate that matches exactly the first `n` rows, or all rows if there are at most `n`."""
        if not 0 < n < len(self):
            return F.lit(n > 0)
        rows = self._rows
        for bits in range(_BUCKET_BITS, 65, _BUCKET_BITS):
            buckets, sizes = zip(
                *(
                    self._histogram
                    if bits == _BUCKET_BITS
                    else self._count_buckets(rows, bits)
                )
            )
            bucket_idx = bisect_left(list(accumulate(sizes)), n)
            rows = rows.where(self._bucket(bits) == buckets[bucket_idx])
            n = n - sum(sizes[:bucket_idx])
            if n <= self._sorted_rows:
                break
        cutoff = (
            rows.select(self._place.alias("place"))
            .orderBy("place")
            .limit(n)
            .agg(F.max("place"))
            .first()[0]
        )
        return self._place <= F.struct(
            *(F.lit(value).alias(name) for name, value in cutoff.asDict().items())
        )

    def _bucket(self, bits: int) -> Column:
        return F.shiftright(self._hash, 64 - bits)

    def _count_buckets(self, rows: DataFrame, bits: int) -> list:
        return sorted(rows.groupBy(self._bucket(bits)).count().collect())
