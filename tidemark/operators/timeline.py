"""Values over time: what holds for a key after each of its changes.

A key's changes are put in order piece by piece, so that a key with very many of them needs no task of its own:
only changes of one piece meet, and what a piece leaves behind is one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(changes: DataFrame, key: str, piece: Column, order: Sequence[str], columns: Sequence[str], reset: Column, following: str) -> DataFrame:
    """``changes`` with each of ``columns`` as it stands after the change: its last value that isn't null since the last ``reset``.

    Also adds ``next``: the value of ``following`` at the key's next change, null at its last. A reset row itself has nulls.
    ``order`` must put a key's changes in one order and agree with ``piece``, a number that is never null and
    bounds how many changes of a key meet."""
    by_piece, moment = [key, "_piece"], F.struct(*order)
    news = {c: F.when(reset, F.struct(F.lit(None).cast(changes.schema[c].dataType).alias("value"))).when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"))) for c in columns}
    rows = changes.withColumn("_piece", piece).withColumns({f"_{c}": x for c, x in news.items()})

    # What each piece leaves behind, and what its successor starts with.
    left = rows.groupBy(*by_piece).agg(F.min(F.struct(*order, F.col(following).alias("_following")))["_following"].alias("_opens"),
                                       *[F.max(F.when(F.col(f"_{c}").isNotNull(), F.struct(*order, f"_{c}")))[f"_{c}"].alias(f"_{c}") for c in columns])
    pieces = Window.partitionBy(key).orderBy("_piece")
    before = pieces.rowsBetween(Window.unboundedPreceding, -1)
    edges = left.select(*by_piece, F.lead("_opens").over(pieces).alias("_after"), *[F.last(f"_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns])

    inside = Window.partitionBy(*by_piece).orderBy(moment)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    held = rows.withColumns({"next": F.lead(following).over(inside), "_last": F.lead(F.lit(False), 1, True).over(inside)}
                            | {f"_{c}": F.last(f"_{c}", ignorenulls=True).over(so_far) for c in columns}).join(edges, by_piece)
    # Within a piece, a value or reset of its own goes before anything earlier.
    values = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}")["value"]).otherwise(F.col(f"_before_{c}")["value"]) for c in columns}
    return held.withColumns(values | {"next": F.when(F.col("_last"), F.col("_after")).otherwise(F.col("next"))}).select(*changes.columns, "next")
