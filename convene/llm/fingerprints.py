"""Document fingerprints: the smallest hashes of a text's shingles, as Spark columns.

The 128 smallest distinct hashes are an even sample of all shingles of a text, and those of a
collection follow from those of its parts. From two fingerprints one can tell how much of either
text the other has, and from one how many shingles there are. A text with fewer shingles keeps all of them,
and results about such texts are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convene.session import table_path

#: Words of a shingle.
SHINGLE = 5
#: Hashes of a fingerprint.
HASHES = 128


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, shingle: int = SHINGLE, hashes: int = HASHES) -> Column:
    """The smallest hashes of a text's shingles, ascending.

    Words are separated by white space, in any case. Each word ends a shingle of ``shingle`` words, or of all words up to
    it near the start, so short texts have shingles, too. Null, empty and blank texts have the empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def shingles(hashed: Column) -> Column:
        # What lies before the text is null, which adds nothing to a hash.
        return F.transform(hashed, lambda _, i: F.xxhash64(*[F.get(hashed, i - back) for back in range(shingle)]))

    return _smallest(F.array_distinct(_let(F.transform(words, lambda word: F.xxhash64(word)), shingles)), hashes)


def _smallest(values: Column, hashes: int) -> Column:
    return F.slice(F.sort_array(values), 1, hashes)


def merged(*prints: Column, hashes: int = HASHES) -> Column:
    """The fingerprint of several texts together."""
    return _smallest(reduce(F.array_union, prints), hashes)


def merged_by(docs: DataFrame, keys: list[str], column: str, hashes: int = HASHES) -> DataFrame:
    """The fingerprint of all rows of each group, from the fingerprints in ``column``: ``keys`` and ``column``.

    Every task passes on at most ``hashes`` values of a group, however large it is. Groups whose texts are all empty
    have no row.
    """
    values = docs.select(*keys, F.explode(column).alias(column)).distinct()
    smallest = Window.partitionBy(*keys).orderBy(column)
    kept = values.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= hashes)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list(column)).alias(column))


def _share(sample: Column, one: Column, other: Column) -> Column:
    """The share of ``sample`` that both fingerprints have; 1 if there is none as both are empty, null if it is out of reach."""

    def share(own: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(own, one), other))
        return F.when(F.size(own) > 0, both / F.size(own)).when(F.size(one) == 0, 1.0)

    return _let(sample, share)


def resemblance(one: Column, other: Column, hashes: int = HASHES) -> Column:
    """Shingles that both texts have as a share of those that either has, estimated to about 0.04; 1 for two empty texts."""
    return _share(merged(one, other, hashes=hashes), one, other)


def containment(one: Column, other: Column, hashes: int = HASHES) -> Column:
    """The share of the first text's shingles that the other has, too; 1 if the first is empty.

    The shorter the first text is beside the other, the fewer of its shingles are in the common sample. Null if none is.
    """
    return _share(F.array_intersect(merged(one, other, hashes=hashes), one), one, other)


def shingle_count(print_: Column, hashes: int = HASHES) -> Column:
    """The number of distinct shingles, estimated to about 9 % if there are more than ``hashes``."""
    # The largest of k smallest hashes cuts off a share of about k / n of all 64-bit values.
    share = (F.element_at(print_, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(print_) < hashes, F.size(print_).cast("double")).otherwise((hashes - 1) / share)


def as_text(print_: Column) -> Column:
    """A fingerprint as a string: its hashes in hexadecimal digits, without spaces."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the estimated number of distinct shingles of every document of ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("hashes"))
    return prints.select("doc_id", as_text(F.col("hashes")).alias("fingerprint"), shingle_count(F.col("hashes")).alias("n_shingles"))
