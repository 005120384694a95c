"""Pack documents into training sequences so that adjacent documents are topically related.

Each window starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. The neighbour that overflows is split and its remainder seeds the next
window, so only the last sequence in such a chain is padded. A small corpus is packed as one chain
in a single task. A larger corpus is materialized as token ids and terms, and many chains are
extended round-robin so that one pass retrieves neighbours for all of their seeds.

Every seed is scored against every unused document, so the cost is quadratic in the corpus size. No
text is shuffled, but a few numbers per document are collected to the driver.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from traitmill.llm.bm25 import CorpusStatistics, ShardIndex, compute_term_frequencies
from traitmill.llm.byte_pairs import BytePairEncoder, read_byte_vocabulary
from traitmill.llm.documents import (
    ROW_OVERHEAD_BYTES,
    select_id_and_text,
    get_tokenizer_path,
)
from traitmill.llm.memory import with_memory_release, limit_arrow_batch_size
from traitmill.llm.ragged import (
    SLICE_BYTES,
    byte_sizes,
    flatten,
    concat_parts,
    lengths_to_offsets,
    parent_indices,
    ranges,
    slice_bounds,
    to_binary,
)
from traitmill.llm.retrieval import CorpusIndex
from traitmill.runtime import materialize_as_parquet

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_ENCODED_SCHEMA = "doc_id long, draw long, n_tokens long, n_terms long, ids binary, terms binary, repeats binary"
# Bytes of text to encode at a time, since encoding needs over 10x the input size in memory.
_ENCODED_BYTES = 2**21
# Average windows per chain. Longer chains need more passes, and shorter ones need more padding.
_CHAIN_WINDOWS = 64
# Per-pass limits on query terms and hits, and the minimum retrieval depth. Seeds beyond the limits
# wait for a later pass, and a seed that exhausts its hits is queried again.
_PASS_TERMS = 2**22
_PASS_HITS = 2**20
_LEAST_DEPTH = 128


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, with one row per document piece.

    A piece covers `length` of its document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in sequence `sequence_id`. `ids` holds its token ids as little-endian 32-bit
    integers. `end_id` is appended to every document, so a null or empty text yields only that id.
    Duplicate rows and null document ids are packed normally, ties between neighbours go to the
    smaller id, and other columns are ignored. `tokenizer` is the path to a byte-level BPE file and
    defaults to `byte_bpe_50k.json`. Each task holds up to `shard_bytes` of text at a time, but
    retrieval still covers the whole corpus.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = select_id_and_text(docs)
    vocabulary = read_byte_vocabulary(
        tokenizer or get_tokenizer_path("byte_bpe_50k.json")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        statistics = CorpusStatistics.of(docs)
        # Safe to broadcast: both have a fixed size of a few megabytes.
        vocab_and_stats = docs.sparkSession.sparkContext.broadcast(
            (vocabulary, statistics)
        )
        if statistics.n_bytes + ROW_OVERHEAD_BYTES * statistics.n_docs <= shard_bytes:
            return _pack_in_one_task(docs, vocab_and_stats, window, end_id)
        return _pack_in_passes(docs, vocab_and_stats, window, end_id, shard_bytes)


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into right-padded sequences of `(sequence_id, n_tokens, input_ids)`."""

    @arrow_udf("array<int>")
    def unpack_ids(rows: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(row, "<i4") for row in rows.to_pylist()])

    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(ordered_ids, lit(b""), lambda acc, piece: concat(acc, piece))
    n_tokens = F.sum("length").alias("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(n_tokens, ids.alias("ids"))
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little", signed=True)))
    return sequences.select(
        "sequence_id", "n_tokens", unpack_ids(padded).alias("input_ids")
    )


def _pack_in_one_task(
    docs: DataFrame, vocab_and_stats: Broadcast, window: int, end_id: int
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            rows, (vocabulary, statistics) = (
                pa.Table.from_batches(all_batches),
                vocab_and_stats.value,
            )
            ids, lengths = _encode(BytePairEncoder(vocabulary), rows["text"], end_id)
            order = _retrieval_order(
                ShardIndex(rows["text"], statistics), lengths, window
            )
            offsets = lengths_to_offsets(lengths[order])[np.argsort(order)]
            yield from _split_at_window_boundaries(
                rows["doc_id"], ids, lengths, offsets, window
            ).to_batches(512)

    return (
        docs.repartition(1)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_batches, _PIECES_SCHEMA)
    )


def _pack_in_passes(
    docs: DataFrame,
    vocab_and_stats: Broadcast,
    window: int,
    end_id: int,
    shard_bytes: int,
) -> DataFrame:
    id_type = np.min_scalar_type(max(len(vocab_and_stats.value[0]), end_id))

    @with_memory_release
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BytePairEncoder(vocab_and_stats.value[0])
            for start, end in slice_bounds(
                byte_sizes(batch["text"]) + ROW_OVERHEAD_BYTES, shard_bytes
            ):
                shard = batch[start:end]
                ids, lengths = _encode(encoder, shard["text"], end_id)
                terms, frequencies, n_terms = compute_term_frequencies(shard["text"])
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_id"],
                        "draw": shard["draw"],
                        "n_tokens": lengths,
                        "n_terms": n_terms,
                        "ids": to_binary(ids.astype(id_type), lengths),
                        "terms": to_binary(terms.astype(np.int32), n_terms),
                        "repeats": to_binary(frequencies.astype(np.int32), n_terms),
                    }
                )

    encoded = docs.withColumn("draw", xxhash64("text")).mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )
    encoded = materialize_as_parquet(
        encoded.withColumn("row", monotonically_increasing_id())
    )
    # Order documents by id and text hash so that the result does not depend on the partitioning.
    doc_stats = encoded.select("doc_id", "draw", "row", "n_tokens", "n_terms").toArrow()
    doc_stats = doc_stats.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
    row_ids, n_tokens, n_terms = (
        doc_stats[name].to_numpy() for name in ("row", "n_tokens", "n_terms")
    )
    offsets = _chain_places(
        CorpusIndex(encoded, row_ids, vocab_and_stats.value[1]),
        n_tokens,
        n_terms,
        window,
    )
    row_order = np.argsort(row_ids)
    offset_lookup = docs.sparkSession.sparkContext.broadcast(
        (row_ids[row_order], offsets[row_order])
    )

    @with_memory_release
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(
                byte_sizes(batch["ids"]), min(shard_bytes, SLICE_BYTES)
            ):
                shard, (row_ids, offsets) = batch[start:end], offset_lookup.value
                ids, lengths = flatten(shard["ids"], id_type)
                doc_offsets = offsets[np.searchsorted(row_ids, shard["row"].to_numpy())]
                yield from _split_at_window_boundaries(
                    shard["doc_id"], ids, lengths, doc_offsets, window
                ).to_batches(512)

    return encoded.select("row", "doc_id", "ids").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def _encode(
    encoder: BytePairEncoder, texts: pa.Array | pa.ChunkedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, appending `end_id` to each, and return the flat ids and per-text lengths."""
    bounds = slice_bounds(byte_sizes(texts) + ROW_OVERHEAD_BYTES, _ENCODED_BYTES) or [
        (0, 0)
    ]
    ids, lengths = concat_parts(
        encoder.encode(texts[start:end]) for start, end in bounds
    )
    return np.insert(ids, lengths.cumsum(), end_id), lengths + 1


def _chain_places(
    index: CorpusIndex, lengths: np.ndarray, n_terms: np.ndarray, window: int
) -> np.ndarray:
    """Return each document's token offset in the concatenated chains, each padded to whole windows.

    Chains select documents round-robin and skip hits already assigned to another chain. Every hit
    outranks the candidates that were not retrieved, so each selection is the best unused document
    in the corpus.
    """
    n_docs = len(lengths)
    n_chains = min(n_docs, math.ceil(lengths.sum() / (window * _CHAIN_WINDOWS)))
    seeds = np.arange(n_chains) * n_docs // n_chains
    chain_lengths = np.zeros(n_chains, np.int64)
    is_used = np.zeros(n_docs, bool)
    doc_chains, starts = np.zeros((2, n_docs), np.int64)

    def extend_chain(chain: int, docs: np.ndarray, max_start: int) -> np.ndarray:
        docs = docs[~is_used[docs]]
        offsets = chain_lengths[chain] + lengths_to_offsets(lengths[docs])
        docs = docs[offsets[:-1] <= max_start]
        doc_chains[docs], starts[docs], is_used[docs] = (
            chain,
            offsets[: len(docs)],
            True,
        )
        chain_lengths[chain] = offsets[len(docs)]
        return docs

    pending_chains = deque(range(n_chains))
    depth = _LEAST_DEPTH
    while not is_used.all():
        active_chains = []
        n_query_terms = 0
        n_unfilled = 0
        while (
            pending_chains
            and n_query_terms < _PASS_TERMS
            and len(active_chains) * depth < _PASS_HITS
        ):
            active_chains.append(pending_chains.popleft())
            n_query_terms += n_terms[seeds[active_chains[-1]]]
        for chain, hits in zip(
            active_chains, index.best_unused(seeds[active_chains], is_used, depth)
        ):
            # Drop the chain if its initial seed was already assigned to another chain.
            if not chain_lengths[chain] and not len(
                extend_chain(chain, seeds[[chain]], 0)
            ):
                continue
            window_end = (
                math.ceil((starts[seeds[chain]] + lengths[seeds[chain]]) / window)
                * window
            )
            appended = extend_chain(chain, hits, window_end)
            if chain_lengths[chain] > window_end:
                seeds[chain] = appended[-1]
            else:
                n_unfilled += 1
            pending_chains.append(chain)
        if 4 * n_unfilled > len(active_chains):
            depth = min(4 * depth, _PASS_HITS)
        elif not n_unfilled:
            depth = max(depth // 2, _LEAST_DEPTH)
    return (
        lengths_to_offsets(chain_lengths + -chain_lengths % window)[doc_chains] + starts
    )


def _retrieval_order(index: ShardIndex, lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the document indices in packing order."""
    is_used = np.zeros(len(lengths), bool)
    order, n_tokens, is_used[0] = [0], lengths[0], True
    while len(order) < len(lengths):
        scores = np.where(is_used, -1, index.scores(order[-1]))
        window_end = math.ceil(n_tokens / window) * window
        while len(order) < len(lengths) and n_tokens <= window_end:
            best_doc = scores.argmax()
            order.append(best_doc)
            scores[best_doc], is_used[best_doc] = -1, True
            n_tokens += lengths[best_doc]
    return np.array(order)


def _split_at_window_boundaries(
    doc_ids: pa.Array | pa.ChunkedArray,
    ids: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    window: int,
) -> pa.Table:
    """Split documents at window boundaries, given their start offsets in the token stream."""
    n_pieces = (offsets + lengths - 1) // window - offsets // window + 1
    doc_indices = parent_indices(n_pieces)
    sequence_ids = ranges(offsets // window, n_pieces)
    piece_starts = np.maximum(offsets[doc_indices], sequence_ids * window)
    piece_lengths = (
        np.minimum((offsets + lengths)[doc_indices], (sequence_ids + 1) * window)
        - piece_starts
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - offsets[doc_indices],
            "length": piece_lengths,
            "doc_tokens": lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "ids": to_binary(ids.astype("<u4", copy=False), piece_lengths),
        }
    )
