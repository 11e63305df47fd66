"""Keeping the first delivery of each message of a stream, however late a copy arrives.

What was seen is remembered as intervals of numbers, not as single numbers. A
message joins the interval that it touches, so the state grows with the gaps in
a partition's offsets, not with its messages, and never has to be forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Numbers are kept apart in blocks of this many, so that one busy partition spreads over tasks.
BLOCK = 1 << 16


def contained(first: np.ndarray, last: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each of ``numbers`` lies in one of the intervals, which are in order."""
    at = np.searchsorted(first, numbers, side="right") - 1
    return (at >= 0) & (numbers <= last[at]) if len(first) else np.zeros(len(numbers), bool)


def extended(first: np.ndarray, last: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with ``numbers``, of which they have none yet; neighbours become one interval."""
    first, last = np.concatenate([first, numbers]), np.concatenate([last, numbers])
    order = first.argsort()
    first, last = first[order], last[order]
    apart = first[1:] > last[:-1] + 1
    return first[np.r_[True, apart]], last[np.r_[apart, True]]


def first_deliveries(stream: DataFrame, group: Sequence[str], number: str) -> DataFrame:
    """The rows of ``stream`` whose integral ``number`` is new in its ``group``.

    Of copies in one batch, any one is kept. Rows without a number are all kept, as
    nothing tells whether they are copies.
    """
    # Numbers of 64 bits travel as text: beside a null, pandas would round them.
    wide = [name for name, kind in stream.dtypes if kind == "bigint" and name not in (number, *group)]
    rows = stream.withColumns({name: F.col(name).cast("string") for name in wide}) if wide else stream
    columns = stream.columns

    def unseen(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(a, np.int64) for a in (state.get if state.exists else ([], [])))
        for frame in frames:
            if frame[number].isna().all():
                yield frame[columns]
                continue
            numbers = frame[number].to_numpy(np.int64)
            new = ~(frame[number].duplicated().to_numpy() | contained(first, last, numbers))
            if new.any():
                first, last = extended(first, last, numbers[new])
                yield frame.loc[new, columns]
        state.update((first.tolist(), last.tolist()))

    found = (rows.withColumn("_block", F.floor(F.col(number) / BLOCK)).groupBy(*group, "_block")
             .applyInPandasWithState(unseen, rows.schema, "first array<bigint>, last array<bigint>", "append",
                                     GroupStateTimeout.NoTimeout))
    return found.withColumns({name: F.col(name).cast("bigint") for name in wide}) if wide else found
