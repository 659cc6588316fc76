"""Bit tables that tell tasks which ids matter, so that they leave the rest out of a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_AN_ID = 16
# 64 MB. Beyond 33 million ids the table fills up: it then lets more through, but still every id it was made of.
MOST_BITS = 1 << 29
ROW_BITS = 1 << 15


class Marks:
    """Answers for whole arrays of ids; about one in 16 unmarked ids passes too."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.last = bits, np.uint64(8 * len(bits) - 1)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        place = ids.view("u8") & self.last
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1") & 1).astype(bool)


def table_size(bits: int) -> int:
    """The next power of two, from one row to `MOST_BITS`."""
    return min(MOST_BITS, max(ROW_BITS, 1 << (bits - 1).bit_length()))


def collected(rows: DataFrame, size: int) -> Marks:
    """Marks from the rows (row, bits) of a table of `size` bits; missing rows have no marks."""
    bits = np.zeros((size // ROW_BITS, ROW_BITS // 8), "u1")
    for row in rows.toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], "u1")
    return Marks(bits.ravel())


def marked(ids: DataFrame) -> Marks:
    """Marks for the hashed ids of a table with the one column `id`; the size follows their number up to `MOST_BITS`."""
    size = table_size(BITS_AN_ID * ids.count())
    place = F.col("id").bitwiseAND(F.lit(size - 1))
    places = ids.select(F.shiftright(place, 15).alias("row"), place.bitwiseAND(F.lit(ROW_BITS - 1)).alias("place"))
    # One task joins the bits of a row, so no row is sent more than once.
    rows = places.repartition("row").groupBy("row").agg(F.bitmap_construct_agg("place").alias("bits"))
    return collected(rows, size)
