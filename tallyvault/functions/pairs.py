"""Order-preserving packing of two 32-bit integers into one 64-bit integer.

``max`` of a struct makes Spark sort its entire input, while ``max`` of a long uses hash aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_OFFSET = 2**31
_LOW_BITS = 2**32 - 1


def pack_pair(major: Column, minor: Column) -> Column:
    """Pack two integers into a long that sorts by ``(major, minor)``; null if either is null."""
    return F.shiftleft(major.cast("long"), 32).bitwiseOR(
        minor.cast("long") + _INT_OFFSET
    )


def unpack_major(packed: Column) -> Column:
    """Extract the first element of a packed pair."""
    return F.shiftright(packed, 32).cast("int")


def unpack_minor(packed: Column) -> Column:
    """Extract the second element of a packed pair."""
    return (packed.bitwiseAND(_LOW_BITS) - _INT_OFFSET).cast("int")


def pack_node() -> Column:
    """Pack ``(region_id, node_id)`` into a long."""
    return pack_pair(F.col("region_id"), F.col("node_id"))


def unpack_node(
    node: Column, aliases: tuple[str, str] = ("region_id", "node_id")
) -> list[Column]:
    """Extract the region id and node id from a packed node."""
    return [unpack_major(node).alias(aliases[0]), unpack_minor(node).alias(aliases[1])]
