"""Positional decoding of object URIs.

An object key reads ``<scheme><scope>/<scope_id>/buckets/<perm>:<bucket_id>/objects/<object_id>``.
Decoding is positional and deliberately unvalidated: the first 11 characters
(the length of the scheme) are dropped whatever they are, trailing slashes
are removed, and the rest is split on ``/``.  Segment 0 is the scope, 1 the
scope id, 3 the bucket (less its three-character permission prefix, so
``rw:x`` and ``ro:x`` name the same bucket) and 5 the object id.  A key with
fewer than six segments cannot be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_LENGTH = 11  # length of a scheme such as "objstore://"
PERMISSION_PREFIX_LENGTH = 3  # "rw:" or "ro:"
MIN_SEGMENTS = 6


def key_segments(key: Column) -> Column:
    """Array of the key's path segments after the scheme, trailing '/' removed."""
    rest = F.substr(key, F.lit(SCHEME_LENGTH + 1))
    return F.split(F.rtrim(rest, F.lit("/")), "/", -1)


def decode_key(key: Column, segments: Column | None = None) -> Column:
    """Struct ``valid, scope, scope_id, bucket_id, object_id`` for a key column.

    ``valid`` is null for a null key, false when the key has fewer than six
    segments (the four parts are then null).  ``segments`` may pass the
    key's :func:`key_segments` when they are already computed.
    """
    seg = key_segments(key) if segments is None else segments
    valid = F.size(seg) >= MIN_SEGMENTS

    def part(c: Column) -> Column:
        return F.when(valid, c)

    return F.struct(
        F.when(key.isNotNull(), valid).alias("valid"),
        part(F.get(seg, 0)).alias("scope"),
        part(F.get(seg, 1)).alias("scope_id"),
        part(F.substr(F.get(seg, 3), F.lit(PERMISSION_PREFIX_LENGTH + 1))).alias("bucket_id"),
        part(F.get(seg, 5)).alias("object_id"),
    )


def bucket_equals(scope: Column, scope_id: Column, bucket_id: Column, target) -> Column:
    """Exact, case- and space-sensitive comparison with a target bucket."""
    return (
        (scope == F.lit(target.scope))
        & (scope_id == F.lit(target.scope_id))
        & (bucket_id == F.lit(target.bucket_id))
    )
