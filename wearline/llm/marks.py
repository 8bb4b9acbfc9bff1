"""Marks of few ids among many rows, so that long rows which nothing asks for need not be shuffled by a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap, bits for each id, and most bitmaps: 16 MB in all.  Beyond that more rows are marked without need.
BITMAP_BITS, BITS_PER_ID, MOST_BITMAPS = 1 << 15, 16, 1 << 12


def marked(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows with a column `marked`, false only where the integer in `column` is surely not in the first column of `ids`.

    Some rows are marked by chance, so an exact join of the marked ones has to follow.  `ids` is read twice.
    """
    bitmaps = min(MOST_BITMAPS, ids.count() * BITS_PER_ID // BITMAP_BITS + 1)
    place = lambda value: F.pmod(F.xxhash64(F.col(value).cast("long")), F.lit(bitmaps * BITMAP_BITS))
    bits = ids.select(place(ids.columns[0]).alias("place")).groupBy(F.shiftright("place", 15).alias("bitmap")) \
        .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits"))
    bit = place(column) % BITMAP_BITS
    byte = F.conv(F.hex(F.col("bits").substr((F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), F.shiftright(place(column), 15) == F.col("bitmap"), "left").select(
        *[rows[c] for c in rows.columns], F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("marked"))
