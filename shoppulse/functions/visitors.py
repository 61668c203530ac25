"""Approximate distinct visitor counts in bounded memory, using bitmaps and HyperLogLog sketches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
SKETCH_BITS = 14

_MAX_DIGITS = len(str(2**63))
_MAX_SLOTS = 2**52


@dataclass(frozen=True)
class SlotMapper:
    """Hashes user ids into ``count`` slots. Collisions can undercount users but never overcount."""

    count: int = 2**18
    multiplier: int = 61

    def __post_init__(self) -> None:
        if not 1 <= self.count <= _MAX_SLOTS:
            raise ValueError(
                f"the slot count must be from 1 to {_MAX_SLOTS}, got {self.count}"
            )

    def of(self, id_column: str) -> Column:
        """Return the polynomial hash of the id's decimal string, modulo the slot count.

        A digit's character code is ``ord("0")`` plus its value, so the hash is a weighted sum of
        the digits plus the hash of an equally long string of zeros. The multiplier's powers are
        precomputed modulo the slot count, so the integer arithmetic cannot overflow.
        """
        quoted_id = f"`{id_column}`"
        powers = [
            pow(self.multiplier, exponent, self.count)
            for exponent in range(_MAX_DIGITS + 1)
        ]
        digit_terms = [
            f"abs({quoted_id} DIV {10**i}L % 10) * {powers[i]}L"
            for i in range(_MAX_DIGITS)
        ]

        def build_base_hash(leading_char: str) -> str:
            hashes_by_length = ", ".join(
                f"{ord(leading_char) * leading_power + ord('0') * sum(powers[:i])}L"
                for i, leading_power in enumerate(powers)
            )
            return f"element_at(array({hashes_by_length}), length(cast({quoted_id} AS string)))"

        base_hash = (
            f"if({quoted_id} < 0, {build_base_hash('-')}, {build_base_hash('0')})"
        )
        return F.expr(
            f"({' + '.join([*digit_terms, base_hash])}) % {self.count}L"
        ).alias("slot")


def slot_page(slot: Column) -> Column:
    """Return the 4 KiB bitmap bucket that holds the slot. Spark's bitmap functions are 1-based."""
    return F.bitmap_bucket_number(slot + 1).alias("page")


def count_occupied_slots(slot: Column) -> Column:
    """Count the distinct slots in a group of rows that share a :func:`slot_page`."""
    return F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)))


def visitor_sketch(user_id: Column | str) -> Column:
    """Aggregate user ids into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(user_id, SKETCH_BITS)


def estimate_visitors(sketch: Column) -> Column:
    """Estimate the number of distinct users in a sketch.

    A sketch that was never merged uses an estimator that depends on input order. Merging it with
    itself makes the estimate depend only on the set of users.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
