"""Neighbour scans over ordered per-rider series, safe against hot riders.

A plain ``Window.partitionBy(rider)`` sends every reading of one rider to
one task; a single busy device id can hold a large share of all readings.
Here the window is partitioned by (rider, time bucket) instead, which
splits a hot rider's series into many bounded pieces, and the seams are
stitched exactly with a small per-bucket summary:

1. inside each bucket: ``lag``/``lead``/``row_number`` and running counts;
2. per bucket: row count, flagged-row count, first and last row;
3. per rider over buckets (one row per bucket): the previous bucket's last
   row, the next bucket's first row, and counts before the bucket;
4. join 3 back to 1 on (rider, bucket) and fill the seams.

The result equals a scan over the whole series. The bucket width changes
only how work is split, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonewise.session import ensure_checkpoint_dir

SERIES = "_series"
BUCKET = "_bucket"

# One minute: an ordinary ride has a handful of readings per bucket, and a
# busy shared device id is cut into pieces of one minute of its readings.
DEFAULT_BUCKET_MICROS = 60_000_000


def series_scan(
    rows: DataFrame,
    key: Sequence[str],
    carry: Sequence[str],
    ts: str = "timestamp",
    tie: Sequence[str] = ("seq_no", "shard_id"),
    flag: Column | None = None,
    ahead: Sequence[str] = (),
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    materialize: bool = True,
) -> DataFrame:
    """Attach each row's neighbours within its series.

    Rows sharing ``key`` (NULL equal to NULL) form a series ordered by
    ``ts`` then ``tie``. Adds ``prev``, a struct of the ``carry`` columns of
    the previous row (NULL for the first row); ``next_ts``, the next row's
    timestamp (NULL for the last row); ``pos``, the 1-based position; when
    ``flag`` is given, ``flag_pos``, the number of flagged rows up to and
    including this one; and, when ``ahead`` names columns, ``next``, a struct
    of them from the next row. Also keeps ``_series``, a struct of ``key``.
    ``ts`` must not be NULL. ``materialize`` checkpoints the input rows (an
    eager action); without it, Spark computes the input twice, once for the
    rows and once for the bucket summary.
    """
    order = [F.col(ts), *(F.col(c) for c in tie)]
    flagged = (flag if flag is not None else F.lit(False)).cast("int")
    rows = rows.select(
        "*",
        F.struct(*key).alias(SERIES),
        F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).alias(BUCKET),
        flagged.alias("_flag"),
    )
    # The typed rows are checkpointed in the shared checkpoint folder: the
    # in-bucket window (which shuffles them once by rider and bucket) and the
    # per-bucket summary (which shuffles only partial aggregates) both read
    # that copy, so upstream work such as payload parsing runs once, and a
    # lost executor costs a re-read rather than the whole lineage.
    if materialize:
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    following = F.struct(F.col(ts).alias("ts"), F.struct(*tie).alias("tie"), *ahead)
    inside = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.lag(F.struct(*carry)).over(inside).alias("_prev_local"),
        F.lead(following).over(inside).alias("_next_local"),
        F.row_number().over(inside).alias("_rn"),
        F.sum("_flag").over(upto).alias("_flag_local"),
    )
    summary = rows.groupBy(SERIES, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_flag").alias("_nf"),
        F.min(following).alias("_first"),
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"),
    )
    across = Window.partitionBy(SERIES).orderBy(BUCKET)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    seams = summary.select(
        SERIES,
        BUCKET,
        F.lag("_last").over(across).alias("_prev_bucket"),
        F.lead("_first").over(across).alias("_next_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_nf").over(before), F.lit(0)).alias("_nf_before"),
    )
    out = local.join(seams, [SERIES, BUCKET]).select(
        "*",
        F.coalesce("_prev_local", "_prev_bucket").alias("prev"),
        F.coalesce("_next_local", "_next_bucket").alias("next"),
        (F.col("_n_before") + F.col("_rn")).alias("pos"),
        (F.col("_nf_before") + F.col("_flag_local")).alias("flag_pos"),
    )
    out = out.withColumn("next_ts", F.col("next.ts"))
    internal = [
        BUCKET, "_flag", "_prev_local", "_next_local", "_rn", "_flag_local",
        "_prev_bucket", "_next_bucket", "_n_before", "_nf_before",
    ]
    if flag is None:
        internal.append("flag_pos")
    if not ahead:
        internal.append("next")
    return out.drop(*internal)
