"""Order-dependent results without funnelling rows through one task.

Running counts and totals, sequence numbers, "previous value", "largest
earlier value", exact percentiles and top-n per key are window functions
over an order.  A plain window partitioned by a
hot key (or not partitioned at all) puts that key's rows in one task.  Here
the order is cut into contiguous ranges instead:

1. ``repartitionByRange`` on the order sorts the data into balanced ranges
   (sampling picks the bounds, so a hot key is spread over many ranges);
2. each row is tagged with its range and its index inside the range, and the
   result is written as a reliable checkpoint, which fixes the tags even if a
   stage is recomputed after an executor loss;
3. per range (and key) a small aggregate is computed, carried across ranges
   with a window over that small table, and joined back.

The only data that ever meets in one place is the per-range summary, whose
size is the number of ranges (times keys for keyed variants).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root

RANGE = "_range"
POS = "_pos"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _range_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism, 1)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_positions(df: DataFrame, order: list[Column], num_ranges: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in the total order) and ``_range``.

    ``order`` must be a total order (ties broken), or equal rows get an
    arbitrary but fixed relative order.
    """
    n = num_ranges or _range_count(df)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    tagged = tagged.withColumn(RANGE, F.shiftright("_mid", _ROW_BITS).cast("int")).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = tagged.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the table is as small as the number of ranges.
    starts = counts.select(RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), RANGE)
        .withColumn(POS, F.col("_start") + F.col("_idx"))
        .drop("_mid", "_idx", "_start")
    )


def sequence_numbers(df: DataFrame, order: list[Column], out: str = "seq", start: int = 1) -> DataFrame:
    """Number every row in the total ``order``, from ``start``."""
    pos = with_positions(df, order)
    return pos.withColumn(out, F.col(POS) + F.lit(start)).drop(POS, RANGE)


def _key(keys: list[str]) -> Column:
    # A struct of the keys is never null, groups nulls together and compares
    # null-safely in joins, so null keys need no special handling.
    return F.struct(*[F.col(k) for k in keys])


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: Column, out: str) -> DataFrame:
    """Sum of ``value`` over the rows with the same key at or before each row, in ``order``."""
    pos = with_positions(df.withColumn("_key", _key(keys)).withColumn("_amount", value), order)
    per_range = pos.groupBy(RANGE, "_key").agg(F.sum("_amount").alias("_s"))
    earlier = Window.partitionBy("_key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(RANGE, "_key", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_carry"))
    local = Window.partitionBy(RANGE, "_key").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    return (
        pos.withColumn("_local", F.sum("_amount").over(local))
        .join(carry, [RANGE, "_key"])
        .withColumn(out, (F.col("_carry") + F.col("_local")).cast("bigint"))
        .drop("_key", "_carry", "_local", "_amount", RANGE, POS)
    )


def running_count(df: DataFrame, keys: list[str], order: list[Column], out: str = "running_count") -> DataFrame:
    """Count of rows with the same key at or before each row, in ``order``."""
    return running_total(df, keys, order, F.lit(1).cast("bigint"), out)


def previous_value(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """The value of the previous row with the same key in ``order`` (null for the first)."""
    pos = with_positions(df.withColumn("_key", _key(keys)), order)
    last = pos.groupBy(RANGE, "_key").agg(F.max_by(F.col(value), F.col(POS)).alias("_last"))
    by_range = Window.partitionBy("_key").orderBy(RANGE)
    carry = last.select(RANGE, "_key", F.lag("_last").over(by_range).alias("_carry"))
    local = Window.partitionBy(RANGE, "_key").orderBy(POS)
    return (
        pos.withColumn("_lag_local", F.lag(value).over(local))
        .withColumn("_first", F.row_number().over(local) == 1)
        .join(carry, [RANGE, "_key"])
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag_local")))
        .drop("_key", "_carry", "_lag_local", "_first", RANGE, POS)
    )


def max_before(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """The largest ``value`` among strictly earlier rows with the same key (null for none)."""
    pos = with_positions(df.withColumn("_key", _key(keys)), order)
    per_range = pos.groupBy(RANGE, "_key").agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy("_key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(RANGE, "_key", F.max("_m").over(earlier).alias("_carry"))
    local = Window.partitionBy(RANGE, "_key").orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    return (
        pos.withColumn("_local", F.max(value).over(local))
        .join(carry, [RANGE, "_key"])
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_key", "_carry", "_local", RANGE, POS)
    )


def ranked_percentiles(
    df: DataFrame, groups: list[str], value: str, fractions: dict[str, float | str]
) -> DataFrame:
    """Exact lower percentiles by ranking every distinct value in one distributed sort.

    Equal values are first collapsed to one row with their count (combined
    map-side), so a value repeated very often is a single row.  A running
    total of the counts over the sorted distinct values (range-split, see
    :func:`running_total`) gives each value's last rank, and the value whose
    ranks cover ``ceil(q * n)`` is picked.  No group is ever gathered into
    one task.
    """
    base = df.select(*groups, value).where(F.col(value).isNotNull())
    counted = base.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).asc()]
    cum = running_total(counted, groups, order, F.col("_c"), "_cum").withColumn("_g", _key(groups))
    sizes = cum.groupBy("_g").agg(F.max("_cum").alias("_n"))
    wanted = [F.struct(F.lit(name).alias("_q"), _rank_of(q, "_n").alias("_r")) for name, q in fractions.items()]
    targets = sizes.select("_g", F.explode(F.array(*wanted)).alias("_t")).select("_g", "_t._q", "_t._r")
    picked = cum.join(targets, "_g").where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
    result = picked.groupBy("_g").agg(*[F.max(F.when(F.col("_q") == name, F.col(value))).alias(name) for name in fractions])
    return result.select(*[F.col(f"_g.{g}").alias(g) for g in groups], *fractions)


def _rank_of(q: str | float, n: str) -> Column:
    # ceil(q * n) in exact integer arithmetic (0.95 of 100 is rank 95), at least 1.
    fr = Fraction(str(q))
    return F.greatest(F.lit(1), F.expr(f"(`{n}` * {fr.numerator} + {fr.denominator - 1}) div {fr.denominator}"))


def exact_percentiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    fractions: dict[str, float | str],
    accuracy: int = 10_000,
    materialize: bool = True,
) -> DataFrame:
    """Per group, for each named fraction q, the smallest value v with at least
    a fraction q of the group's values at or below v (lower, discrete percentile).

    Exact without sorting the data:

    1. one aggregate gives each group's size and approximate quantiles just
       below and above every q (rank error at most n / ``accuracy``), which
       bracket the wanted value;
    2. one pass counts the values below each bracket and keeps only the
       values inside it, a small share of the rows;
    3. the wanted rank is picked inside each bracket by a running count over
       the bracket's distinct values, so ties never pile up in one task.

    Should a bracket miss its rank, that group is computed by
    :func:`ranked_percentiles`, which ranks all of its values.
    """
    names = list(fractions)
    delta = 3.0 / accuracy
    base = df.select(F.struct(*[F.col(g) for g in groups]).alias("_g"), F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # The passes below all read the narrow (group, value) rows: materialise
    # them once instead of recomputing their source for every pass (callers
    # that already did so pass ``materialize=False``).
    if materialize:
        base = reliable_checkpoint(base)
    probes = []
    for name in names:
        q = float(fractions[name])
        probes += [max(q - delta, 0.0), min(q + delta, 1.0)]
    approx = F.percentile_approx("_v", F.array(*[F.lit(p) for p in probes]), accuracy)
    stats = base.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), approx.alias("_b"))
    bracket = [stats["_g"], stats["_n"]]
    for i, name in enumerate(names):
        q = float(fractions[name])
        lo = F.col("_min") if q - delta <= 0 else F.col("_b")[2 * i].cast(base.schema["_v"].dataType)
        hi = F.col("_max") if q + delta >= 1 else F.col("_b")[2 * i + 1].cast(base.schema["_v"].dataType)
        bracket += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), _rank_of(fractions[name], "_n").alias(f"_r{i}")]
    brackets = stats.select(*bracket)
    tagged = base.join(brackets, "_g")
    inside = [(F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")) for i in range(len(names))]
    counts = tagged.groupBy("_g").agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(len(names))],
        *[F.count_if(inside[i]).alias(f"_in{i}") for i in range(len(names))],
    )
    want = counts.join(brackets.select("_g", *[f"_r{i}" for i in range(len(names))]), "_g")
    targets = want.select(
        "_g",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        (F.col(f"_r{i}") - F.col(f"_below{i}")).alias("_k"),
                        ((F.col(f"_r{i}") > F.col(f"_below{i}")) & (F.col(f"_r{i}") <= F.col(f"_below{i}") + F.col(f"_in{i}"))).alias("_ok"),
                    )
                    for i in range(len(names))
                ]
            )
        ).alias("_t"),
    ).select("_g", "_t.*")
    any_in = inside[0]
    for cond in inside[1:]:
        any_in = any_in | cond
    members = tagged.where(any_in).select(
        "_g", "_v", F.explode(F.array(*[F.when(inside[i], F.lit(i)) for i in range(len(names))])).alias("_i")
    ).where(F.col("_i").isNotNull())
    # Equal values collapse to one row with their count before the running
    # sum, so a bracket full of ties costs one row, not one row per value.
    distinct_values = members.groupBy("_g", "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_g", "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct_values.withColumn("_cum", F.sum("_c").over(running))
    picked = ranked.join(targets.where("_ok"), ["_g", "_i"]).where(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    )
    result = picked.groupBy("_g").agg(*[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)])
    missed = targets.where(~F.col("_ok")).select("_g").distinct()
    if missed.limit(1).count() > 0:
        redo = base.join(missed, "_g", "left_semi").select(*[F.col(f"_g.{g}").alias(g) for g in groups], F.col("_v").alias(value))
        exact = ranked_percentiles(redo, groups, value, fractions)
        result = result.join(missed, "_g", "left_anti").select(*[F.col(f"_g.{g}").alias(g) for g in groups], *names)
        return result.unionByName(exact)
    return result.select(*[F.col(f"_g.{g}").alias(g) for g in groups], *names)


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, salts: int | None = None) -> DataFrame:
    """The first ``n`` rows of every key in ``order`` (ties broken by ``order``).

    Two phases so that a hot key never lands in one task: each key is split
    into ``salts`` sub-groups by a hash of the row, the first ``n`` of every
    sub-group are kept, and the final pick runs over at most ``n * salts``
    candidates per key.
    """
    s = salts or _range_count(df)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(s))
    local = Window.partitionBy(*keys, "_salt").orderBy(*order)
    candidates = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (
        candidates.drop("_r", "_salt")
        .withColumn("_r", F.row_number().over(final))
        .where(F.col("_r") <= n)
        .drop("_r")
    )
