"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) that is built and probed by built-in functions.

A hash picks one block, and one bit in each of the block's eight words. The filter is a table of the blocks in use, so
it is small for few members and never outgrows the broadcast limit, however many there are. At 32 MiB it lets about
one stranger in 500 pass among ten million members.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from riskfold.functions.sql import quoted
from riskfold.llm.rows import broadcast_limit, column, unused_column_name

_WORDS_PER_BLOCK = 8
# The words of a block, and as much again for its place in the broadcast table.
_BLOCK_BYTES = 2 * 8 * _WORDS_PER_BLOCK


def apply_bloom_filter(
    rows: DataFrame, members: DataFrame, hash_column: str
) -> DataFrame:
    """All ``rows`` whose 64-bit ``hash_column`` is also in ``members``, and a few others. They are not shuffled.

    A null hash is among nothing. Repeated rows stay repeated, and repeated members count once.
    """
    # An odd number of blocks depends on all bits of a hash, and not just on those that pick the bits of the words.
    n_blocks = max(broadcast_limit(rows.sparkSession) // _BLOCK_BYTES - 1, 0) | 1
    block = pmod(column(hash_column), lit(n_blocks))
    name = unused_column_name(rows)
    bits = [
        expr(f"shiftleft(1L, int(shiftright({quoted(hash_column)}, {6 * at}) & 63))")
        for at in range(_WORDS_PER_BLOCK)
    ]
    words = {f"{name}_{at}": bit for at, bit in enumerate(bits)}
    blocks = members.groupBy(block.alias(name)).agg(
        *(bit_or(bit).alias(word) for word, bit in words.items())
    )
    passes = reduce(
        operator.and_, (col(word).bitwiseAND(bit) != 0 for word, bit in words.items())
    )
    return rows.join(broadcast(blocks), (block == col(name)) & passes).drop(
        name, *words
    )
