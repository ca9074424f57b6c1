"""Hash-based helpers: reproducible split buckets and sparse-vector entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(doc_id: Column, seed: int = 11, modulus: int = 10_000) -> Column:
    """Bucket in [0, modulus) from the first 8 hex digits of md5('<seed>:<doc_id>').

    The bucket depends only on the id, never on partitioning or row order, so a
    split made with it is reproducible and keeps all rows of one id on one side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus).cast("int")


def sparse_entries(vector: Column) -> Column:
    """``array<struct<bucket:int, value:double>>`` of the non-zero entries of an ML vector.

    Empty for a vector without entries. The vector is never made dense.
    """
    fields = F.unwrap_udt(vector)
    return F.transform(
        F.arrays_zip(fields["indices"], fields["values"]),
        lambda entry: F.struct(entry["indices"].alias("bucket"), entry["values"].alias("value")),
    )
