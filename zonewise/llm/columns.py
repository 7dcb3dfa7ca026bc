"""Column expressions shared by the text operators, all run by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\f\r"
#: Runs of anything but the six characters of WHITE_SPACE.
SPACED_WORD = r"\S+"
#: Runs of ASCII letters, digits and everything beyond ASCII.
#: These named classes run several times faster than lists of ranges.
PLAIN_WORD = r"[\p{Alnum}\P{ASCII}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain reference to a computed column may be inlined by the optimizer and
    then runs again for every element of the lambda that uses it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    # Spark lower-cases pure ASCII text far faster than it translates characters.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """Array of the words of ``text``; NULL text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def count_words(text: Column, pattern: str = SPACED_WORD) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def window_hashes(tokens: Column, size: int, step: int = 1) -> Column:
    """64-bit hashes of ``size`` consecutive items each, from every ``step``-th position on."""
    def hash_at(i: Column) -> Column:
        return F.xxhash64(*[F.get(tokens, i + k) for k in range(size)])

    last = F.size(tokens) - size
    starts = F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))
    return F.when(last >= 0, F.transform(starts, hash_at)).otherwise(F.array().cast("array<bigint>"))


def covered(spans: Column) -> Column:
    """Positions covered by sorted (pos, n) spans; overlaps count once."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["pos"] + span["n"])
        return F.struct(
            (state["total"] + end - F.least(end, F.greatest(state["end"], span["pos"]))).alias("total"),
            end.alias("end"),
        )

    return F.aggregate(spans, start, add, lambda state: state["total"])


def without_positions(items: Column, dropped: Column) -> Column:
    """``items`` less those at the sorted 0-based positions in ``dropped``.

    Copies the stretches between dropped positions, so that the work grows
    with the length of the array however many positions go.
    """
    def stretches(edges: Column) -> Column:
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size(edges) - 2),
                lambda i: F.slice(items, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1),
            )
        )

    return let(F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(items))), stretches)


def pack(rows: DataFrame) -> DataFrame:
    """All columns in one struct ``row``, so that working columns cannot clash."""
    return rows.select(F.struct("*").alias("row"))


def unpack(packed: DataFrame, **added: Column) -> DataFrame:
    """The packed columns again; ``added`` ones replace those of the same name."""
    taken = {name.lower() for name in added}
    fields = packed.schema["row"].dataType.fieldNames()
    order = [name for name in fields if name.lower() not in taken or name in added]
    kept = [added.pop(n).alias(n) if n in added else F.col("row")[n].alias(n) for n in order]
    return packed.select(*kept, *[c.alias(n) for n, c in added.items()])
