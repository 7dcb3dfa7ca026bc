"""Best average power over fixed durations, as coaches use it to judge form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECOND = 1_000_000
DURATIONS_S = (5, 60, 300, 1200)
HOLD_S = 30


def best_power(readings: DataFrame, durations_s: Sequence[int] = DURATIONS_S, hold_s: int = HOLD_S) -> DataFrame:
    """Per device and duration, the greatest mean power and the first window that reached it.

    ``readings`` have a device and a time; those without power are left out.
    A reading's power holds until the device's next reading if that follows
    within ``hold_s`` seconds, else for no time. A window starts at a reading.

    A device's time is cut into spans just longer than the longest duration,
    and every reading also joins the span before its own. Each span then holds
    all that its windows need, so a busy device spreads over many tasks. The
    energy up to a window's end is a running sum that only moves forward.
    Energies are compared as whole watt-microseconds.
    """
    span = (max(durations_s) + hold_s) * SECOND
    order = F.struct("seq_no", "shard_id")
    # Of readings at the same instant only the last one holds for any time.
    # Repeated deliveries are equal, so they fall together here as well.
    powered = readings.where(F.col("power_watts").isNotNull()).groupBy(
        "device_id", F.unix_micros("timestamp").alias("at")
    ).agg(F.max_by("power_watts", order).cast("bigint").alias("watts"))
    own = F.floor(F.col("at") / F.lit(span))
    spans = powered.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("span"))
    inside = Window.partitionBy("device_id", "span").orderBy("at")
    gap = F.lead("at").over(inside) - F.col("at")
    held = spans.withColumn("lasts", F.when(gap <= hold_s * SECOND, gap).otherwise(F.lit(0)))
    held = held.withColumn("energy", F.col("watts") * F.col("lasts"))
    before = F.coalesce(F.sum("energy").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def window_energy(seconds: int):
        end = F.col("at") + F.lit(seconds * SECOND)
        upto = inside.rangeBetween(Window.unboundedPreceding, seconds * SECOND)
        last = {c: F.last(c).over(upto) for c in ("at", "lasts", "watts")}
        beyond = F.greatest(last["at"] + last["lasts"] - end, F.lit(0)) * last["watts"]
        return F.sum("energy").over(upto) - beyond - before

    windows = held.select("device_id", "span", "own", "at", *(
        window_energy(d).alias(f"energy_{d}") for d in durations_s
    )).where(F.col("own") == F.col("span"))
    best = windows.groupBy("device_id").agg(*(
        F.max(F.struct(F.col(f"energy_{d}").alias("energy"), (-F.col("at")).alias("sooner"))).alias(f"best_{d}")
        for d in durations_s
    ))
    rows = F.inline(F.array(*(
        F.struct(F.lit(d).alias("duration_s"), (F.col(f"best_{d}.energy") / F.lit(d * SECOND)).alias("best_watts"),
                 F.timestamp_micros(-F.col(f"best_{d}.sooner")).alias("start_ts"))
        for d in durations_s
    )))
    return best.select("device_id", rows)
