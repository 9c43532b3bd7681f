"""Working through the sorted groups of a partition without a call per group."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut anew so that no group is divided."""
    kept = None
    for frame in frames:
        if kept is not None:
            frame = pd.concat([kept, frame], ignore_index=True)
        going_on = frame[key] == frame[key].iloc[-1] if len(frame) else None
        if going_on is None:
            continue
        kept = frame[going_on]
        if len(kept) < len(frame):
            yield frame[~going_on]
    if kept is not None:
        yield kept
