"""For each row of a history, the latest earlier row that is at least as great."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import output_path
from quarry.sources.tables import write_table


def latest_at_least(df: DataFrame, by: str, order: Sequence[str], value: str) -> DataFrame:
    """``df`` with ``since_<column>`` for each column of ``order``, taken from the latest earlier row of the same ``by``
    whose ``value`` is equal or greater; NULL where all earlier ones are less.

    ``order`` must be unique within ``by``, and no column may be NULL.  The history is cut into even ranges, so one long
    group is shared out over many tasks.  What a range can't answer by itself meets the few rows that later ranges can
    still see: those that no later row of their own range exceeds.
    """
    since = [f"since_{c}" for c in order]
    columns = [by, *order, value]
    types = {**{c: df.schema[c].dataType.simpleString() for c in columns},
             **{s: df.schema[c].dataType.simpleString() for s, c in zip(since, order)}}
    # asks: still without an answer; seen: a possible answer for rows after its range
    schema = ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", asks boolean, seen boolean"

    def look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, standing = None, []  # rows that no later one exceeds, greatest first

        def still_seen() -> pd.DataFrame:
            return pd.DataFrame([(group, *at, v, *[None] * len(order), False, True) for v, at in standing],
                                columns=[*types, "asks", "seen"])

        for batch in batches:
            found = []
            for key, v, asks, *at in batch[[by, value, "asks", *order]].itertuples(index=False, name=None):
                if key != group:
                    if standing:
                        yield still_seen()
                    group, standing = key, []
                while standing and standing[-1][0] < v:
                    standing.pop()
                if asks:
                    found.append((key, *at, v, *(standing[-1][1] if standing else [None] * len(order)), not standing, False))
                standing.append((v, at))
            yield pd.DataFrame(found, columns=[*types, "asks", "seen"])
        if standing:
            yield still_seen()

    rows = df.select(*columns, F.lit(True).alias("asks"))
    ranges = rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order)
    first = write_table(ranges.mapInPandas(look_back, schema), output_path(df.sparkSession, "look_back"))
    # a row can ask and be seen; it takes part once
    rest = first.where("asks OR seen").groupBy(*columns).agg(F.bool_or("asks").alias("asks"))
    second = rest.repartition(by).sortWithinPartitions(by, *order).mapInPandas(look_back, schema)
    return first.where("NOT asks AND NOT seen").union(second.where("NOT seen")).drop("asks", "seen")
