"""Bloom filter that avoids shuffling text for joins that match only some of the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark bitmaps have a fixed size of this many bits. The page limit caps the filter at 32 MB.
_PAGE_BITS = 32_768
_MAX_PAGES = 8192
_BITS_PER_KEY = 64


def bloom_might_contain(key: Column, keys_df: DataFrame) -> Column:
    """Return a predicate that tests whether ``key`` may be in the single-column ``keys_df``.

    Uses a single-hash Bloom filter that is sent to every task. There are no false negatives, even
    for null, but false positives are possible, so an exact join must follow. The filter size is
    capped, so a very large key set only increases the false positive rate.
    """
    n_pages = min(_MAX_PAGES, 1 + keys_df.count() * _BITS_PER_KEY // _PAGE_BITS)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        position = F.pmod(F.xxhash64(value), F.lit(n_pages * _PAGE_BITS))
        return F.floor(position / _PAGE_BITS).alias("page"), (
            position % _PAGE_BITS
        ).alias("bit")

    empty_pages = keys_df.sparkSession.range(0, n_pages, 1, 1).select("id", F.lit(None))
    pages = (
        keys_df.toDF("key")
        .select(*locate_bit(F.col("key")))
        .union(empty_pages)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("page", "bits")))["bits"])
    )
    page, bit = (part.cast("int") for part in locate_bit(key))
    byte = F.substring(F.get(pages.scalar(), page), F.shiftright(bit, 3) + 1, 1)
    return F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
