"""Join shapes that stay fast when one key holds a large share of the rows.

Orders and order lines are heavily skewed (one customer places a few percent
of all orders, one product holds a tenth of all lines). The helpers here keep
the skewed side where Spark can split it, and broadcast only sides whose size
has been checked.

* Inner and left-outer joins keep the big, skewed side on the left: adaptive
  execution can then split a hot partition of that side into several tasks,
  each joined with the same small slice of the other side.
* "Every X with its Y, or nulls" is written as an inner join plus the X rows
  with no Y at all, found with an anti join against the *distinct* keys of Y.
  The distinct keys are partially aggregated before the shuffle, so a hot key
  sends one row per task, never its whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast to every executor.
# A million narrow rows is a few tens of megabytes on the wire.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    Beyond ``max_rows`` the DataFrame is returned unmarked and Spark plans a
    shuffled join (sort-merge, split on skew by adaptive execution).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def keys_of(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key``, pre-aggregated on the map side."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def present_keys(
    stored: DataFrame, key: str, probe: DataFrame, small: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Distinct non-null ``key`` values of ``probe`` that also occur in ``stored``.

    For checking a few incoming keys against a large stored table: the
    probe's distinct keys are broadcast when their count allows, so the
    stored table is scanned (one column) and probed in place, never shuffled.
    ``small`` passes a bound the caller has already proven (for example the
    probe's row count); when None the distinct keys are counted. Beyond the
    bound both sides are shuffled on the key instead.
    """
    wanted = keys_of(probe, key)
    if small is None:
        wanted = bounded_broadcast(wanted, max_rows)
    elif small:
        wanted = F.broadcast(wanted)
    return stored.select(key).join(wanted, key, "left_semi").distinct()


def with_unmatched(
    matched: DataFrame,
    preserved: DataFrame,
    other: DataFrame,
    key: str,
) -> DataFrame:
    """``matched`` plus each ``preserved`` row whose key has no ``other`` row.

    Columns of ``matched`` that ``preserved`` lacks are null-padded. This is
    the outer half of an outer join, computed without ever grouping the
    other side's hot keys in one task.
    """
    lonely = preserved.join(keys_of(other, key), key, "left_anti")
    return matched.unionByName(lonely, allowMissingColumns=True)
