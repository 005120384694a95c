"""Build a globally sorted index of the captures in a set of archives with an external k-way merge.

Each task that reads archives sorts its own captures into a run. The runs are range-partitioned,
and a loser tree (Knuth, volume 3, 5.4.1) merges their slices within each partition. Partitioning
uses the full sort key, so even a single URL's captures can span as many tasks as needed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    try_to_timestamp,
    unix_micros,
    when,
)

from traitmill import settings
from traitmill.llm.ragged import find_runs
from traitmill.operators.joins import salted_join
from traitmill.operators.ordering import number_rows
from traitmill.runtime import materialize_with_metrics

_METADATA_COLUMNS = (
    "url",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "length",
)
_SORT_COLUMNS = ("url_key", "time", "page_order", "archive", "offset")
_INT64_MIN = -(2**63)
# Skips the scheme, user info and `www.`, then captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Return a SURT-style sort key that groups URLs by site, such as `com,example)/a?x=1&y=2`.

    Lowercases the URL, sorts its query parameters, and drops the scheme, user info, `www.`, default
    ports and fragment. A null URL gives an empty key.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    parameters = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), parameters)),
    )
    return coalesce(key, lit(""))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Build a sorted index of the records from `read_archives`, excluding their payloads.

    `position` is the zero-based row number by `url_key` and capture time, with ties broken by page
    id, archive and offset; unparseable timestamps and null ids sort first. `capture_number` numbers
    each URL's captures from 1 to `n_captures`. Extra input columns are ignored.
    """
    time = unix_micros(try_to_timestamp("captured_at"))
    captures = records.select(
        url_key(col("url")).alias("url_key"),
        coalesce(time, lit(_INT64_MIN)).alias("time"),
        coalesce("page_id", lit(_INT64_MIN)).alias("page_order"),
        *["archive", "offset", "captured_at", "page_id", *_METADATA_COLUMNS],
    ).fillna({"archive": "", "offset": 0})
    runs = captures.sortWithinPartitions(*_SORT_COLUMNS).withColumns(
        {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    runs, metrics = materialize_with_metrics(runs, n_rows=count("*"))
    n_partitions = max(
        1,
        math.ceil(metrics["n_rows"] * 8 / settings.rows_per_task(records.sparkSession)),
    )
    partitioned = runs.repartitionByRange(
        n_partitions, *_SORT_COLUMNS, "place"
    ).sortWithinPartitions("place")
    index = number_rows(
        partitioned.mapInArrow(_merge_range, partitioned.schema), "position"
    )
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    return salted_join(index, url_stats, ["url_key"]).select(
        *[
            "position",
            "url_key",
            "captured_at",
            "page_id",
            "archive",
            "offset",
            *_METADATA_COLUMNS,
        ],
        (col("position") - col("first") + 1).alias("capture_number"),
        col("n").alias("n_captures"),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    # Python sorts strings by code point, which matches Spark's UTF-8 byte ordering.
    keys = list(
        zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
    )
    runs = [
        keys[start : start + n] for start, n in zip(*find_runs(table["run"].to_numpy()))
    ]
    yield from table.take([key[-1] for key in merge_runs(runs)]).to_batches()


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per level of a loser tree; ties go to earlier runs."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run: int) -> tuple:
        """Return `(is_exhausted, next_item, run)`, so that exhausted runs sort last."""
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    # Node n has children 2n and 2n + 1. The leaves, one per run, start at index `n_runs`.
    winners = [None] * n_runs + [read_next(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = read_next(run), (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
