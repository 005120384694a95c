"""Tests that packing keeps executor off-heap memory usage low."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.llm.corpora import make_documents, generate_prose
from traitmill.llm import packing
from traitmill.llm.memory import with_memory_release


def measure_max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest Arrow batch sent to Python from a 24 MB partition."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 4000) AS text")
    return max(row.n for row in df.mapInArrow(get_batch_sizes, "n long").collect())


def test_search_uses_small_arrow_batches_and_restores_session_config(
    spark, monkeypatch
):
    original_search = packing._chain_places
    batch_sizes = []

    def search_spy(*args):
        batch_sizes.append(measure_max_batch_bytes(spark))
        return original_search(*args)

    monkeypatch.setattr(packing, "_chain_places", search_spy)
    packing.pack_documents(
        make_documents(spark, [generate_prose(seed, 20) for seed in range(8)]),
        shard_bytes=1000,
    )
    assert max(batch_sizes) < 5e6
    assert measure_max_batch_bytes(spark) > 20e6


def test_task_releases_freed_memory_to_os():
    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1000
        )

    @with_memory_release
    def task(_):
        arrays = [np.ones(50_000, np.uint8) for _ in range(2000)]
        # Retaining a few arrays fragments the heap, so it cannot shrink automatically.
        yield arrays[49::50], get_rss_mb()

    ((retained_arrays, peak_mb),) = task(iter([]))
    assert len(retained_arrays) == 40 and get_rss_mb() < peak_mb - 50
