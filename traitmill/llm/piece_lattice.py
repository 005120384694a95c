"""Segment words into SentencePiece pieces using a join and an array aggregation in Spark SQL."""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    greatest,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from traitmill.runtime import create_local_table

SPACE_MARK = "▁"
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Minimum fractional bits in a fixed-point cost, comparable to float32 for sums in the hundreds.
_MIN_FRACTION_BITS = 16


@dataclass(frozen=True)
class PieceTable:
    """The vocabulary of a SentencePiece model, with each piece's id and log-probability.

    `surfaces` holds the bytes that each id decodes to. `first_byte_id` is the id of byte 0 if the
    model uses byte fallback for unknown characters.
    """

    model: bytes
    pieces: list[tuple[str, int, float]]
    surfaces: list[bytes]
    unknown_id: int
    first_byte_id: int | None

    @classmethod
    def load(cls, path: str) -> "PieceTable":
        """Load a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integer merge ranks that cannot be
        meaningfully summed, so they are converted to log-probabilities using Zipf's law.
        """
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids, surfaces, byte_ids = [], [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                ids += [] if processor.is_unused(piece_id) else [piece_id]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, scores.round()):
            ranks = 1 + np.searchsorted(np.sort(-scores), -scores)
            scores = -np.log(ranks * (1 / ranks).sum())
        pieces = list(zip(processor.id_to_piece(ids), ids, scores.tolist()))
        return cls(
            model, pieces, surfaces, processor.unk_id(), min(byte_ids, default=None)
        )

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(score for _, _, score in self.pieces) - _UNKNOWN_PENALTY


class _EdgeCodec:
    """Packs an edge into a long, which Spark collects, sorts and adds much faster than a struct.

    From the most significant bits down, the fields are: end position, length deficit (the longest
    piece's length minus this piece's), fixed-point cost, length deficit again, and piece id. Edges
    therefore sort by end position, longest first. The last three fields also encode a path as its
    total cost and last piece, so the path with the smaller value is the better one.
    """

    def __init__(self, table: PieceTable, max_length: int):
        self.longest = max(len(piece) for piece, _, _ in table.pieces)
        self._unknown_id = table.unknown_id
        self._id_bits = (len(table.surfaces) - 1).bit_length()
        self._length_bits = (self.longest - 1).bit_length()
        self._cost_at = self._id_bits + self._length_bits
        self._end_at = 63 - max_length.bit_length()
        self._path_bits = self._end_at - self._length_bits
        integer_bits = math.ceil(-table.unknown_score).bit_length()
        self._fraction_bits = self._path_bits - self._cost_at - integer_bits
        if self._fraction_bits < _MIN_FRACTION_BITS:
            raise ValueError(
                f"Words of {max_length} characters are too long for this vocabulary"
            )

    def of_piece(self, length: int, piece_id: int, score: float) -> int:
        """Encode a piece as an edge with no end position."""
        length_deficit = self.longest - length
        cost = round(max(-score, 0) * 2**self._fraction_bits)
        path = cost << self._cost_at | length_deficit << self._id_bits | piece_id
        return length_deficit << self._path_bits | path

    def ending_at(self, end: Column, code: Column) -> Column:
        """Build an edge from an encoded piece and its end position in the word."""
        return shiftleft(end.cast("long"), self._end_at) + code

    def viterbi(self, edges: Column) -> Column:
        """Return the piece ids on the lowest-cost path through the sorted edges.

        The accumulator holds the best path to each position seen so far. The first edge to reach a
        position appends a path, and a later edge replaces it if the new path is better.
        """

        def relax(best_paths: Column, edge: Column) -> Column:
            end = self._end(edge)
            prefix_cost = best_paths[self._start(edge, end)].bitwiseAND(
                -(2**self._cost_at)
            )
            path = prefix_cost + edge.bitwiseAND(2**self._path_bits - 1)
            return (
                when(size(best_paths) == end, array_append(best_paths, path))
                .when(best_paths[end] <= path, best_paths)
                .otherwise(array_append(F.slice(best_paths, 1, end), path))
            )

        def backtrack(best_paths: Column) -> Column:
            def step(ends: Column, _: Column) -> Column:
                start = self._start(best_paths[ends[0]], ends[0])
                return when(ends[0] == 0, ends).otherwise(array_prepend(ends, start))

            ends = array_remove(
                aggregate(best_paths, array(size(best_paths) - 1), step), 0
            )
            return transform(ends, lambda end: self._id(best_paths[end], end))

        return aggregate(edges, array(lit(0).cast("long")), relax, backtrack)

    def fields(self, edge: Column) -> Column:
        """Unpack an edge into an `(end, start, id, cost)` struct."""
        end = self._end(edge)
        return struct(
            end.alias("end"),
            self._start(edge, end).alias("start"),
            self._id(edge, end).alias("id"),
            shiftright(edge.bitwiseAND(2**self._path_bits - 1), self._cost_at).alias(
                "cost"
            ),
        )

    def _end(self, edge: Column) -> Column:
        return shiftright(edge, self._end_at).cast("int")

    def _start(self, code: Column, end: Column) -> Column:
        length_deficit = shiftright(code, self._id_bits).bitwiseAND(
            2**self._length_bits - 1
        )
        return end + length_deficit.cast("int") - self.longest

    def _id(self, code: Column, end: Column) -> Column:
        """Return the piece id, or the negated position for an unknown character."""
        piece_id = code.bitwiseAND(2**self._id_bits - 1).cast("int")
        return when(piece_id == self._unknown_id, -end).otherwise(piece_id)


def segment_words(
    words: DataFrame, table: PieceTable, max_length: int, merge_order: bool = False
) -> DataFrame:
    """Add an `ids` column with the best segmentation of each word.

    Rows must be distinct and have a `word` of 1 to `max_length` characters. Every substring up to
    the maximum piece length is joined to the piece table to produce the lattice edges, which are
    grouped by word and decoded with the Viterbi algorithm. Ties go to the segmentation with the
    longer last piece. With `merge_order`, the edges are applied as BPE merges instead. Input that
    is already partitioned by a subset of its columns is not shuffled.
    """
    codec = _EdgeCodec(table, max_length)
    piece_codes = [
        (piece, codec.of_piece(len(piece), piece_id, score))
        for piece, piece_id, score in table.pieces
    ]
    pieces = create_local_table(
        words.sparkSession, piece_codes, "piece string, code long"
    )
    start, end = col("start"), col("end")
    starts = sequence(greatest(end - codec.longest, lit(0)), end - 1)
    # The aggregation sorts the edges, which is cheap if they are presorted by its leading key.
    hashed = words.withColumn("word_hash", xxhash64("word")).sortWithinPartitions(
        "word_hash"
    )
    substrings = (
        hashed.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn("start", explode(starts))
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    edges = substrings.join(broadcast(pieces), "piece", "left")
    edges = edges.filter(col("code").isNotNull() | (end - start == 1))
    unknown_code = lit(codec.of_piece(1, table.unknown_id, table.unknown_score))
    edge = codec.ending_at(end, coalesce("code", unknown_code))
    lattices = edges.groupBy("word_hash", *words.columns)
    lattices = lattices.agg(sort_array(collect_list(edge)).alias("edges"))
    if merge_order:
        path = _merged(col("edges"))
        lattices = lattices.withColumn("edges", transform("edges", codec.fields))
    else:
        path = codec.viterbi(col("edges"))
    return lattices.select(*words.columns, _spelled(path, table).alias("ids"))


def _merged(edges: Column) -> Column:
    """Apply the edges as BPE merges and return the resulting piece ids.

    Edges are visited by ascending cost, then left to right, and applied only if they span exactly
    two pieces. The accumulator is a bit string with a 1 at each piece boundary.
    """

    def get_span(boundaries: Column, edge: Column) -> Column:
        return substring(boundaries, edge["start"] + 1, edge["end"] - edge["start"] + 1)

    def apply_merge(boundaries: Column, edge: Column) -> Column:
        zeros = repeat(lit("0"), edge["end"] - edge["start"] - 1)
        merged = overlay(boundaries, zeros, edge["start"] + 2)
        return when(get_span(boundaries, edge).rlike("^10*10*1$"), merged).otherwise(
            boundaries
        )

    def get_piece_ids(boundaries: Column) -> Column:
        return F.filter(edges, lambda edge: get_span(boundaries, edge).rlike("^10*1$"))[
            "id"
        ]

    def add_sort_key(edge: Column) -> Column:
        return struct(edge["cost"], edge["end"], -edge["start"], edge.alias("edge"))

    sorted_edges = sort_array(transform(edges, add_sort_key))["edge"]
    return aggregate(
        sorted_edges, repeat(lit("1"), F.length("word") + 1), apply_merge, get_piece_ids
    )


def _spelled(path: Column, table: PieceTable) -> Column:
    """Replace unknown characters with byte fallback ids if available, or else the unknown id."""

    def get_fallback_ids(position: Column) -> Column:
        if table.first_byte_id is None:
            return array(lit(table.unknown_id))
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", position, 1)), lit("(..)")
        )
        return transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + table.first_byte_id
        )

    return flatten(
        transform(
            path,
            lambda token: when(token >= 0, array(token)).otherwise(
                get_fallback_ids(-token)
            ),
        )
    )
