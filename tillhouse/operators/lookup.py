"""Skew-resistant joins between fact tables and dimensions of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import lru_cache
from sys import maxsize

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tillhouse.operators.relational import project, quoted, scanned_bytes
from tillhouse.storage.scratch import materialize

# Keys with at least this fraction of the fact rows are salted across tasks. At most
# 1 / HOT_KEY_FRACTION keys qualify, which bounds the number of replicated dimension rows.
HOT_KEY_FRACTION = 0.002

# With too few salt values, several could hash to the same task and leave the load skewed.
MIN_SALTS = 128

# Maximum expected size of a static dimension, such as dates, facilities, campaigns or reasons.
FIXED_LIST_BYTES = 4 * 2**20

SALT = "_salt"

_isolate_replicas: ContextVar[bool] = ContextVar("copies_apart", default=False)


def fits_broadcast(dimension: DataFrame, repeats: int = 1) -> bool:
    """Whether a dimension's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark does not see rows multiplied by ``explode``; ``repeats`` is the most that there can be.
    """
    return _fits_size_limit(dimension, _get_broadcast_threshold(dimension) / repeats)


def broadcast_static_dimension(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint, if needed, to a fixed-size dimension such as the date dimension.

    Spark broadcasts it automatically unless the broadcast threshold is lowered or disabled. In
    that case the hint is added after a size check, to avoid shuffling a fact table by date.
    """
    if _get_broadcast_threshold(dimension) < FIXED_LIST_BYTES and _fits_size_limit(
        dimension, FIXED_LIST_BYTES
    ):
        return broadcast(dimension)
    return dimension


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fits_size_limit(dimension: DataFrame, max_bytes: float) -> bool:
    """Return whether Spark's file-based size estimate for a dimension is at most ``max_bytes``.

    Spark estimates a join's size as the product of its inputs. A dimension's joins only add
    columns, so the total size of the scanned tables is used when that is smaller.
    """
    estimated_bytes = (
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        int(str(estimated_bytes)) <= max_bytes
        or scanned_bytes(dimension, maxsize) <= max_bytes
    )


@contextmanager
def copies_apart() -> Iterator[None]:
    """Include the input partition ID in the salt of joins built within this context.

    Duplicate rows from different partitions can then get different salts. This blocks predicate
    pushdown through the join, so it suits results that are written in full. Outside this context,
    duplicates share a salt and rely on the skew handling of adaptive query execution.
    """
    token = _isolate_replicas.set(True)
    try:
        yield
    finally:
        _isolate_replicas.reset(token)


def lookup(
    fact: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    repeats: int = 1,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on ``key`` without sending all rows of a hot key to one task.

    A small enough dimension is broadcast, which avoids shuffling the fact. Otherwise the key
    columns are scanned for hot keys, and the join is salted for those keys. If the fact is
    expensive to compute, pass its upstream DataFrame as ``census`` to scan that instead.

    With ``spread_by``, the salt is a hash of only those columns and is kept in the result as
    ``SALT``. Grouping by those columns, the key and the salt then needs no extra shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is 'inner' or 'left', not {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    unsalted_df = project(fact, "*", **{SALT: "0"}) if spread_by else fact
    if fits_broadcast(dimension, repeats):
        return unsalted_df.join(broadcast(dimension), keys, how)
    if repeats > 1:
        # Force a sort-merge join, or Spark may underestimate the dimension and broadcast it.
        dimension = dimension.hint("merge")
    is_hot = _hot_key_predicate(fact if census is None else census, keys)
    if is_hot == "false":
        return unsalted_df.join(dimension, keys, how)
    salted_df = _with_salts(fact, keys, is_hot, "false", spread_by)
    joined_df = salted_df.join(
        _with_salts(dimension, keys, "false", is_hot), [*keys, SALT], how
    )
    return joined_df if spread_by else joined_df.drop(SALT)


def join_facts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two fact tables, either of which may have hot keys.

    Each hot key is salted on the side where it has more rows and replicated on the other.
    """
    left_counts = _find_hot_keys(_KeyHashes.of(left, keys))
    right_counts = _find_hot_keys(_KeyHashes.of(right, keys))
    left_hashes = {
        key_hash
        for key_hash, count in left_counts.items()
        if count >= right_counts.get(key_hash, 0)
    }
    is_hot_left = _key_hash_predicate(keys, left_hashes)
    is_hot_right = _key_hash_predicate(keys, right_counts.keys() - left_hashes)
    salted_left = _with_salts(left, keys, is_hot_left, is_hot_right)
    salted_right = _with_salts(right, keys, is_hot_right, is_hot_left)
    return salted_left.join(
        salted_right.hint("merge") if left_counts or right_counts else salted_right,
        [*keys, SALT],
    ).drop(SALT)


def anti_join(fact: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return fact rows with no match in ``keys``, which must be distinct, using :func:`lookup`."""
    joined_df = lookup(fact, project(keys, *key, _found="true"), key, "left")
    return joined_df.filter("_found IS NULL").drop("_found")


def flag_matched_keys(
    fact: DataFrame, dimension: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in the dimension.

    When the dimension is too large to broadcast, the set of orphan keys usually still fits. It
    is derived from the fact's distinct keys, so the fact itself need not be shuffled.
    """
    lookup_keys = project(dimension, key)
    flag_on_match = True
    if not fits_broadcast(lookup_keys):
        orphan_keys = project(fact, key).distinct().join(lookup_keys, key, "left_anti")
        lookup_keys = materialize(orphan_keys, "orphan-keys")
        flag_on_match = False
    joined_df = lookup(fact, project(lookup_keys, key, _listed="true"), key, "left")
    is_matched = f"{key} IS NOT NULL AND (_listed IS NOT NULL) = {flag_on_match}"
    return project(joined_df, "*", **{flag_col: is_matched}).drop("_listed")


def _hash_keys(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


@dataclass(frozen=True)
class _KeyHashes:
    """A DataFrame's hashed join keys. Equality is based on the query plan's semantic hash."""

    plan: int
    codes: DataFrame = field(compare=False)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> _KeyHashes:
        hashes_df = project(df, code=_hash_keys(keys))
        return cls(hashes_df.semanticHash(), hashes_df)


@lru_cache(maxsize=32)
def _find_hot_keys(keys: _KeyHashes) -> dict[int, int]:
    """Return the row count for each hot key hash, including null keys.

    Keys with fewer than ``MIN_SALTS`` rows are never hot, regardless of their share of the rows.
    A stale cached result affects performance but not correctness.
    """
    counts = keys.codes.rollup("code").count()
    top_counts = dict(
        counts.orderBy(desc("count")).take(round(1 / HOT_KEY_FRACTION) + 1)
    )
    threshold = max(HOT_KEY_FRACTION * top_counts.pop(None, 0), MIN_SALTS)
    return {
        key_hash: count for key_hash, count in top_counts.items() if count >= threshold
    }


def _hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str:
    return _key_hash_predicate(keys, set(_find_hot_keys(_KeyHashes.of(df, keys))))


def _key_hash_predicate(keys: Sequence[str], key_hashes: set[int]) -> str:
    literals = ", ".join(f"{key_hash}L" for key_hash in sorted(key_hashes))
    return f"{_hash_keys(keys)} IN ({literals})" if key_hashes else "false"


def _with_salts(
    df: DataFrame,
    keys: Sequence[str],
    salt_when: str,
    replicate_when: str,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Salt rows matching ``salt_when`` and replicate those matching ``replicate_when`` per salt.

    The salt is a hash of ``salt_cols``, defaulting to the first few non-join columns, which
    usually identify the row. Unlike a random salt, it is deterministic across task retries.
    """
    num_salts = max(
        MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = "spark_partition_id()" if _isolate_replicas.get() else "0"
    hash_inputs = (
        salt_cols
        or [partition_id, *(quoted(name) for name in df.columns if name not in keys)][
            :4
        ]
    )
    salt_expr = (
        "0"
        if salt_when == "false"
        else f"if({salt_when}, pmod(hash({', '.join(hash_inputs)}), {num_salts}), 0)"
    )
    explode_expr = f"explode(if({replicate_when}, sequence(0, {num_salts - 1}), array({salt_expr})))"
    return df.selectExpr(
        "*", f"{salt_expr if replicate_when == 'false' else explode_expr} AS {SALT}"
    )
