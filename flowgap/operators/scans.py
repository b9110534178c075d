"""Ordered scans that stay parallel when one connection holds most of the rows.

A plain ``Window.partitionBy(connection)`` puts a whole connection into one
task. A long bulk transfer can hold a large share of all packets, so every
ordered operation here is split in two levels:

* rows are cut into *buckets* of a bounded size along the order key
  (sequence-number ranges, time slices, frame ranges), and the per-row work
  is a window over ``(key, bucket)``;
* what crosses a bucket edge (a running minimum, the next or previous row)
  comes from a small table with one row per non-empty bucket, scanned with a
  window over the key alone.

Both windows are bounded: a bucket holds a bounded number of distinct
positions, and a key holds a bounded number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgap.session import spread

# Sequence and ACK numbers are 32-bit; 2^16 buckets of 2^16 positions each.
SEQ_BUCKET_BITS = 16
# Time slices of 2^20 microseconds (about one second): rows per slice are
# bounded by the packet rate of the link.
TIME_BUCKET_BITS = 20
# Frame ranges of 2^16 frames: frame numbers are unique within a capture.
FRAME_BUCKET_BITS = 16
# Parts over which the rows of one position are dealt; each is one bit of a long.
PARTS = 62


def extreme_beyond(
    values: DataFrame,
    queries: DataFrame,
    keys: list[str],
    *,
    above: bool,
    largest: bool,
    bucket_bits: int = SEQ_BUCKET_BITS,
) -> DataFrame:
    """For each distinct query position, the extreme value at strictly farther positions.

    ``values`` has columns ``keys + [pos, value]`` and ``queries`` has
    ``keys + [pos]``. The result for position p is the minimum (or, with
    ``largest``, the maximum) ``value`` over value rows of the same key whose
    position is strictly above p (``above=True``) or strictly below it.
    ``value`` may be a struct (compared field by field). Positions without
    any such value are dropped. Returns ``keys + [pos, result]``, one row per
    distinct query position. Positions must be bounded (32-bit TCP numbers).
    If ``queries`` has a column ``part`` (from :func:`part_of`), the result has
    one row per distinct position and part, to be joined on both.

    Equal positions are collapsed by a partial aggregation before any
    shuffle, so a position repeated by a large share of rows costs one row.
    The two sides are combined with a full outer join on the position rather
    than a union: an aggregate over a union of inputs that are each
    hash-partitioned can be planned without an exchange although the union
    does not co-locate its inputs' partitions, which splits groups.
    """
    found = extremes_beyond(values, queries, keys, {"value": largest}, above=above, bucket_bits=bucket_bits)
    return found.withColumnRenamed("value", "result")


def extremes_beyond(
    values: DataFrame,
    queries: DataFrame,
    keys: list[str],
    largest: dict[str, bool],
    *,
    above: bool,
    bucket_bits: int = SEQ_BUCKET_BITS,
) -> DataFrame:
    """:func:`extreme_beyond` for several value columns in one scan, each with its own extreme.

    ``largest`` names the columns and tells which take the maximum; the others
    take the minimum. The result has them under their names, where none is null.
    """
    held = values.groupBy(*keys, "pos").agg(*_extremes(largest))
    parted = "part" in queries.columns
    # Parts are single bits, so one number per position tells all parts that ask for it.
    asked = queries.groupBy(*keys, "pos").agg(F.bit_or("part" if parted else F.lit(1)).alias("_q"))
    points = held.join(asked, [*keys, "pos"], "full")
    found = _beyond(points, points, keys, largest, above, bucket_bits)
    return _per_part(found) if parted else found.drop("_q")


def extremes_among(
    rows: DataFrame,
    keys: list[str],
    largest: dict[str, bool],
    *,
    above: bool,
    bucket_bits: int = SEQ_BUCKET_BITS,
) -> DataFrame:
    """:func:`extremes_beyond` for values and queries in the same ``rows``, which are then shuffled once and not joined.

    A row with a ``part`` asks for what lies beyond its position; one with values tells them. Either may be null.
    """
    points = rows.groupBy(*keys, "pos").agg(*_extremes(largest), F.bit_or("part").alias("_q"))
    return _per_part(_beyond(points, rows, keys, largest, above, bucket_bits))


def _extremes(largest: dict[str, bool]) -> list[Column]:
    return [(F.max if top else F.min)(c).alias(c) for c, top in largest.items()]


def _per_part(found: DataFrame) -> DataFrame:
    return found.withColumn("part", F.explode(parts_in("_q"))).drop("_q")


def _beyond(points: DataFrame, rows: DataFrame, keys: list[str], largest: dict[str, bool], above: bool,
            bucket_bits: int) -> DataFrame:
    """The extremes beyond each point with a ``_q``; ``rows`` are what the points were made of, or the points."""
    order = F.desc if above else F.asc
    bucket = F.shiftright("pos", bucket_bits)

    def so_far(place: list[str], along: str) -> list[Column]:
        before = Window.partitionBy(*place).orderBy(order(along)).rowsBetween(Window.unboundedPreceding, -1)
        return [(F.max if top else F.min)(c).over(before).alias(f"{along}_{c}") for c, top in largest.items()]

    per_bucket = rows.groupBy(*keys, bucket.alias("_b")).agg(*_extremes(largest))
    carry = per_bucket.select(*keys, "_b", *so_far(keys, "_b"))
    picks = [(F.greatest if top else F.least)(f"pos_{c}", f"_b_{c}").alias(c) for c, top in largest.items()]
    return (
        spread(points.withColumn("_b", bucket), *keys, "_b").select(*keys, "_b", "pos", "_q", *so_far([*keys, "_b"], "pos"))
        .filter(F.col("_q").isNotNull())
        .join(carry, [*keys, "_b"], "left")
        .select(*keys, "pos", *picks, "_q")
        .dropna(subset=list(largest))
    )


def part_of(column: str) -> Column:
    """One of ``PARTS`` single bits by the hash of ``column``.

    Rows that share a position are dealt over these parts, so that a position
    which fills half a connection is not joined by one task.
    """
    place = F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def parts_in(bits: str) -> Column:
    """The parts whose bits are set in column ``bits``, as an array."""
    every = F.array(*[F.lit(1 << i) for i in range(PARTS)]).cast("array<bigint>")
    return F.when(F.bit_count(bits) == 1, F.array(bits)).otherwise(
        F.filter(every, lambda bit: bit.bitwiseAND(F.col(bits)) != 0))


# Coarsening of the bucket index at each further level of the neighbour scan:
# 2^12 first-level buckets per next-level bucket (about 71 minutes of time slices).
COARSER_BITS = (12,)
# The bucket of rows without a place, which come first.
NO_BUCKET = -(1 << 62)


def neighbour(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    bucket: Column,
    *,
    following: bool,
    prefix: str,
    coarser: tuple[int, ...] = COARSER_BITS,
    _level: int = 0,
) -> DataFrame:
    """Add ``prefix + v`` holding v of the next (or previous) row per key in ``order``.

    ``bucket`` must be a long expression that never decreases along
    ``order`` (for example the first order column shifted right), so the
    order within a key is the order of ``(bucket, order)``. The first (or
    last) row of a key gets nulls. ``order`` must be total within a key for a
    deterministic result.

    Rows next to a bucket edge take their neighbour from the adjacent
    non-empty bucket. That per-bucket table can itself be large (a sparse
    connection has about one row per bucket), so the same scan is applied to
    it with buckets ``2**coarser[0]`` times wider, and so on; only the last
    level is a window over the whole key, on a table whose size is bounded by
    the key's time span (or frame range) over the coarsest width.
    """
    b, nb, edge, head, across, hv = (f"_b{_level}", f"_nb{_level}_", f"_edge{_level}", f"_head{_level}",
                                     f"_across{_level}", f"_hv{_level}")
    ordered = [F.col(c) for c in order]
    w_in = Window.partitionBy(*keys, b).orderBy(*ordered)
    shift = F.lead if following else F.lag
    facing = F.lag if following else F.lead
    # A bucket that is never null: the join below would filter nulls on one side only, and both sides could not share one shuffle.
    d = df.withColumn(b, F.coalesce(bucket, F.lit(NO_BUCKET)))
    # The first level holds all rows; the others one per bucket.
    d = (d if _level else spread(d, *keys, b)).select(
        "*",
        *[shift(v).over(w_in).alias(nb + v) for v in values],
        shift(F.lit(1)).over(w_in).isNull().alias(edge),
        # The row the neighbouring bucket needs: this bucket's first row (or last, looking back).
        facing(F.lit(1)).over(w_in).isNull().alias(head),
    )
    heads = d.filter(F.col(head)).select(*keys, b, F.struct(*[F.col(v) for v in values]).alias(hv))
    if coarser:
        heads = neighbour(
            heads, keys, [b], [hv], F.shiftright(b, coarser[0]), following=following, prefix="_x",
            coarser=coarser[1:], _level=_level + 1,
        ).select(*keys, b, F.col("_x" + hv).alias(across))
    else:
        heads = heads.select(*keys, b, shift(hv).over(Window.partitionBy(*keys).orderBy(b)).alias(across))
    d = d.join(heads, [*keys, b], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col(edge), F.col(across)[v]).otherwise(F.col(nb + v)))
    return d.drop(b, edge, head, across, *[nb + v for v in values])


def running_index(df: DataFrame, keys: list[str], order: str, bucket_bits: int = FRAME_BUCKET_BITS) -> DataFrame:
    """Add ``_index``: the 0-based position of each row per key in ``order`` (unique per key).

    Counts per bucket of ``order`` are summed across buckets with a small
    window, and positions within a bucket come from ``row_number``, so no
    task sees more than one bucket of one key.
    """
    based = df.withColumn("_b", F.shiftright(order, bucket_bits))
    counts = based.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *keys, "_b",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    inner = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(order)) - 1
    return based.withColumn("_in", inner).join(offsets, [*keys, "_b"]).withColumn(
        "_index", (F.col("_off") + F.col("_in")).cast("bigint")
    ).drop("_b", "_in", "_off")
