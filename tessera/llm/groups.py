"""Groups of rows out of partitions sorted by key, for tasks that handle many small groups per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of a partition sorted by ``key`` in frames that cut no group, each with the end of every row's group.

    Only the group cut by the end of a batch is held over to the next one.
    """
    held: list[pd.DataFrame] = []

    def joined() -> tuple[pd.DataFrame, np.ndarray]:
        rows = pd.concat(held, ignore_index=True)
        values = rows[key].to_numpy()
        ends = np.append(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, len(rows))
        return rows, np.repeat(ends, np.diff(ends, prepend=0))

    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        last = int(np.argmax((values == values[-1]).all(axis=1)))
        if last or (held and (held[-1][key].to_numpy()[-1] != values[0]).any()):
            held.append(frame.iloc[:last])
            yield joined()
            held.clear()
        held.append(frame.iloc[last:])
    if held:
        yield joined()
