"""A Bloom filter made of built-in expressions that drops most non-matching rows at scan time.

Spark's own runtime filter needs a selective predicate on the small side, is limited to a few
million keys and does not help anti joins. This is a blocked Bloom filter: all bits for a key are in
one 64-bit word, so a lookup costs one hash and one memory access.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    get,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType

from nightreel.sources.workspace import LARGE_ROW_WRITE_OPTIONS, materialize

BITS_PER_KEY = 16

# With fewer bits per key than this, the false positive rate approaches 100%.
_MIN_BITS_PER_KEY = 1
_MAX_HASHES = 5
_WORDS_PER_SECTION = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as a single row holding an array of 64-bit words.

    `words` is the array length and `marks` is the number of bits set per key.
    """

    stored: DataFrame
    words: int
    marks: int
    key_type: DataType

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, max_bytes: int) -> "BloomFilter | None":
        """Build a filter from a key column, or return None if no useful one fits in `max_bytes`."""
        num_words = min(-(-num_keys * BITS_PER_KEY // 64), max_bytes // 8)
        if not num_keys or 64 * num_words < _MIN_BITS_PER_KEY * num_keys:
            return None
        (key_field,) = keys.schema
        num_hashes = min(max(round(0.6 * 64 * num_words / num_keys), 1), _MAX_HASHES)
        zero_words = keys.sparkSession.range(num_words).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        bitset_df = (
            zero_words.union(
                keys.select(
                    *_hash_to_word_and_mask(col(key_field.name), num_words, num_hashes)
                )
            )
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(expr(f"word div {_WORDS_PER_SECTION} AS section"))
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(section, bits))).bits) AS bits"
                )
            )
        )
        return cls(
            materialize(bitset_df, LARGE_ROW_WRITE_OPTIONS),
            num_words,
            num_hashes,
            key_field.dataType,
        )

    def may_hold(self, key: str) -> Column:
        """Return a non-null membership predicate. It allows false positives but no false negatives."""
        word_idx, mask = _hash_to_word_and_mask(
            col(key).try_cast(self.key_type), self.words, self.marks
        )
        return get(self.stored.scalar(), word_idx).bitwiseAND(mask).eqNullSafe(mask)


def _hash_to_word_and_mask(
    key: Column, num_words: int, num_hashes: int
) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(num_hashes)
    )
    masks = (call_function("shiftleft", expr("1L"), position) for position in positions)
    return (shiftrightunsigned(key_hash, 32) % num_words).cast("int"), reduce(
        _bitwise_or, masks
    )


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
