"""Laws of the incremental jobs: restarts, reruns and merge order."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from scorelake.operators.relational import latest_per_key


def _landing_copy(data_dir, table, parts):
    """Split one extract into ``parts`` files in load order (a landing folder)."""
    src = pq.read_table(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="landing-")
    step = (src.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(src.slice(i * step, step), os.path.join(folder, f"{table}_{i:03d}.parquet"))
    return folder, src


def test_latest_per_key_matches_window_on_a_hot_key(spark):
    rows = [("hot", i % 7, f"v{i % 5}", float(i % 3)) for i in range(500)] + [("cold", 1, None, 2.0)]
    df = spark.createDataFrame(rows, "k string, a int, b string, c double")
    order = [("a", True, True), ("b", False, True)]
    fast = sorted(map(tuple, latest_per_key(df, ["k"], order).collect()))
    from scorelake.operators.relational import _latest_per_key_window
    slow = sorted(map(tuple, _latest_per_key_window(df, ["k"], order).collect()))
    assert fast == slow == [("cold", 1, None, 2.0), ("hot", 6, "v0", 0.0)]
