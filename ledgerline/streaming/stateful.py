"""The stateful processor behind the live change feed.

It runs with ``applyInPandasWithState``: Spark groups a micro-batch by key,
ships each key's rows to a Python worker as Arrow batches, and keeps the
key's state in its state store between batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

FEED_STATE = "live boolean, last_offset bigint"


def change_feed(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit each change of a key's current row, in log order.

    The state says whether the key's current row is live.  A delete of a
    key that is not live changes nothing and is not emitted.  A record that
    arrives behind a higher offset is emitted too, and leaves the state to it.
    """
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["_offset", "_partition"], kind="stable").reset_index(drop=True)
    live_before, last = (bool(state.get[0]), int(state.get[1])) if state.exists else (False, -1)
    deleted = rows["deleted"].astype(bool).to_numpy()
    prev_live = np.concatenate([[live_before], ~deleted[:-1]])
    if rows["_offset"].iloc[-1] > last:
        state.update((not deleted[-1], int(rows["_offset"].iloc[-1])))
    yield rows[~deleted | prev_live].reset_index(drop=True)
