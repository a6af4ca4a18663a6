"""A blocked Bloom filter (Putze, Sanders and Singler, WEA 2007) using Spark built-in functions.

All bits for a key are in one block, here a 64-bit word, so a probe is one array access and one mask.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from runrate.llm.columns import let, stored

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
NUM_HASHES = 6
# Caps the filter at 16 MB. Beyond eight million keys, the false positive rate increases instead.
MAX_BLOCKS = 1 << 21


class BlockedBloomFilter:
    """Bloom filter over the ``key`` column of a DataFrame with ``n_keys`` rows.

    ``blocks`` exposes the filter as a scalar subquery that Spark evaluates once and sends to every
    task. Spark does not allow subqueries inside lambdas, so project it to a named column before
    probing from one.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS):
        self.n_blocks = min(n_keys * BITS_PER_KEY // 64 + 1, max_blocks)
        key_hash = xxhash64("key")
        masks_df = keys_df.select(
            self._block(key_hash).alias("block"), _bit_mask(key_hash).alias("bits")
        )
        zero_blocks_df = keys_df.sparkSession.range(self.n_blocks).select("id", lit(0))
        blocks_df = (
            masks_df.union(zero_blocks_df)
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"))
        )
        sorted_blocks = sort_array(collect_list(struct("block", "bits")))["bits"]
        self.blocks = stored(blocks_df.agg(sorted_blocks.alias("blocks"))).scalar()

    def _block(self, key_hash: Column) -> Column:
        return (shiftrightunsigned(key_hash, 6 * NUM_HASHES) % self.n_blocks).cast(
            "int"
        )

    def might_contain(self, blocks: Column, key: Column) -> Column:
        """Test ``key`` for membership. False positives are possible, but false negatives are not."""

        def all_bits_set(key_hash: Column) -> Column:
            unset_bits = bitwise_not(get(blocks, self._block(key_hash)))
            return unset_bits.bitwiseAND(_bit_mask(key_hash)) == 0

        return let(xxhash64(key), all_bits_set)


def _bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using each 6-bit group of the hash's low bits as a position to set."""
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
