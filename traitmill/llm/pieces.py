"""SentencePiece encoding of documents through a relational lattice, and decoding.

A text is normalized and cut into words wherever no piece can span the cut, so the best split of
the text is the best splits of its words. Documents are dealt into blocks. Each block asks for its
distinct words, the lattice (`piece_lattice`) splits a word once for a whole region of blocks, and
the answers return to the blocks. Regions keep every group bounded at any corpus size: the
commonest word is asked for once per block, and a bucket hears from one region only. A word too long
for the lattice is split whole by its block's own task (`long_words`).

Under a unigram model the ids are SentencePiece's own. Under a BPE model Viterbi gives the likeliest
split over the same vocabulary, which decodes to the same text but is often not the split that
merging gives. To feed a network trained on that model's ids, pass `merge_order=True`.
"""

import json
import math
from base64 import b64encode
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from traitmill.llm.documents import (
    ROW_OVERHEAD_BYTES,
    repartition_for_compute,
    select_id_and_text,
    text_bytes,
)
from traitmill.llm.long_words import LongWordSplitter
from traitmill.llm.piece_lattice import SPACE_MARK, PieceTable, segment_words
from traitmill.llm.ragged import (
    SLICE_BYTES,
    flatten,
    lengths_to_offsets,
    find_runs,
    to_binary,
    to_lists,
)
from traitmill.llm.words import Words
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.runtime import materialize_with_metrics

_BLOCKS_PER_REGION = 128
# A word has some thirty edges, so the lattice gets this many times the text's groups and tasks.
_LATTICE_PARTITION_FACTOR = 4


def encode_documents(
    docs: DataFrame,
    table: PieceTable,
    merge_order: bool = False,
    block_bytes: int = 2**23,
    max_word_bytes: int = 1024,
) -> DataFrame:
    """`(doc_id, ids)` for every row. A null text gives null, and an empty one no ids.

    A run of over `max_word_bytes` with no place to cut, such as one letter repeated, is split whole
    outside the lattice, so that length does not change the result. Repeated rows and null ids
    pass through, and other columns are ignored. A task holds about `block_bytes` of text; copies
    of a text spread by their ids, and a row whose repeats would flood a block is encoded only once.
    """
    keyed = select_id_and_text(docs).withColumn("key", xxhash64("doc_id", "text"))
    sizes = keyed.groupBy("key").agg(
        F.max(text_bytes() + ROW_OVERHEAD_BYTES).alias("size"), count("*").alias("n")
    )
    sizes, found = materialize_with_metrics(
        sizes.withColumn("floods", expr(f"(n - 1) * size > {block_bytes}")),
        usual_bytes=expr("sum(if(floods, 0, n * size))"),
        flooding_bytes=expr("sum(if(floods, size, 0))"),
    )

    def encode(rows: DataFrame, n_bytes: int | None) -> DataFrame:
        n_blocks = max(1, math.ceil((n_bytes or 0) / block_bytes))
        return _encode_blocks(
            select_id_and_text(rows), n_blocks, table, merge_order, max_word_bytes
        )

    if not found["flooding_bytes"]:
        return encode(keyed, found["usual_bytes"])
    marked = lookup_join(
        keyed,
        materialize_with_stats(sizes.filter("floods").select("key", "floods")),
        ["key"],
        "left",
    )
    flooding = marked.filter("floods")
    once = encode(
        flooding.selectExpr("key AS doc_id", "text").distinct(), found["flooding_bytes"]
    )
    repeats = lookup_join(
        flooding.select("doc_id", "key"),
        materialize_with_stats(once.toDF("key", "ids")),
        ["key"],
    )
    usual = encode(marked.filter("floods IS NULL"), found["usual_bytes"])
    return usual.unionByName(repeats.drop("key"))


def _encode_blocks(
    docs: DataFrame,
    n_blocks: int,
    table: PieceTable,
    merge_order: bool,
    max_word_bytes: int,
) -> DataFrame:
    model = table.model
    steps = _BlockEncoder(
        _joinable_bytes(table),
        max_word_bytes,
        min(n_blocks, _BLOCKS_PER_REGION),
        np.min_scalar_type(len(table.surfaces)),
        docs.sparkSession.sparkContext.broadcast(table),
        merge_order,
    )

    @arrow_udf("binary")
    def normalize_and_compress(texts: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=model)
        packer = zstandard.ZstdCompressor(1)

        def compress(text: str) -> bytes:
            return packer.compress(
                processor.normalize(text).replace(SPACE_MARK, " ").encode()
            )

        packed = [compress(text.as_py()) if text.is_valid else None for text in texts]
        return pa.array(packed, pa.binary())

    block = pmod(xxhash64("doc_id", "text"), n_blocks)
    blocks = docs.withColumn("block", block).withColumn(
        "text", normalize_and_compress("text")
    )
    blocks = repartition_for_compute(blocks, "block").groupBy("block")
    asked = blocks.applyInArrow(
        lambda rows: steps.ask(rows), "route long, words string"
    )
    # Bucket and sender share one column, so both readers need all columns and share one shuffle.
    bucket = expr(f"route DIV {steps.blocks_per_region}")
    asked = repartition_for_compute(
        asked, bucket, spread=_LATTICE_PARTITION_FACTOR
    ).withColumn("bucket", bucket)
    words = asked.selectExpr(
        "bucket AS bucket", "explode(split(words, ' ')) AS word"
    ).distinct()
    split = segment_words(words, table, max_word_bytes, merge_order)
    both = asked.groupBy("bucket").cogroup(split.groupBy("bucket"))
    answers = both.applyInArrow(
        lambda questions, known: steps.answer(questions, known),
        "block long, bucket long, counts binary, ids binary",
    )
    both = blocks.cogroup(repartition_for_compute(answers, "block").groupBy("block"))
    return both.applyInArrow(
        lambda rows, known: steps.assemble(rows, known), "doc_id long, ids array<int>"
    )


def decode(ids: Column | str, table: PieceTable) -> Column:
    """The text of an array of ids; null for a null array.

    Control ids give nothing, null ids and those out of range the unknown mark, and bytes that are
    not UTF-8 the replacement character. As in SentencePiece, a `▁` in a text returns as a space.
    """
    encoded = json.dumps([b64encode(surface).decode() for surface in table.surfaces])
    surfaces = from_json(lit(encoded), "array<binary>").cast("array<string>")
    unknown = lit(table.surfaces[table.unknown_id].decode())
    text = concat_ws(
        "", transform(ids, lambda at: coalesce(get(surfaces, at), unknown))
    )
    if SentencePieceProcessor(model_proto=table.model).normalize("a")[0] == SPACE_MARK:
        text = regexp_replace(text, "^ ", "")
    return make_valid_utf8(when(isnotnull(ids), text))


def _joinable_bytes(table: PieceTable) -> np.ndarray:
    """For each pair of bytes, whether a piece or a character can hold them side by side."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for _, at, _ in table.pieces:
        for pair in zip(table.surfaces[at], table.surfaces[at][1:]):
            joinable[pair] = True
    return joinable.ravel()


@dataclass(frozen=True)
class _BlockEncoder:
    """The exchange between blocks and buckets.

    A block's words stand in an order that only its rows decide, so answers need not repeat them.
    """

    joinable: np.ndarray
    max_word_bytes: int
    blocks_per_region: int
    id_type: np.dtype
    table: Broadcast
    merge_order: bool

    def ask(self, rows: pa.Table) -> pa.Table:
        """For each bucket, the block's distinct words that belong to it."""
        _, words, _ = self._split(rows)
        short = words.dictionary.filter(~self._is_long(words.dictionary))
        marked, buckets, order = self._sort_into_buckets(short)
        starts, lengths = find_runs(buckets[order])
        region, sender = divmod(rows["block"][0].as_py(), self.blocks_per_region)
        wanted = region * self._buckets_per_region + buckets[order[starts]]
        return pa.table(
            {
                "route": wanted * self.blocks_per_region + sender,
                "words": pc.binary_join(to_lists(marked.take(order), lengths), " "),
            }
        )

    def answer(self, questions: pa.Table, known: pa.Table) -> pa.Table:
        """For each block, the ids of the words it asked this bucket for."""
        lists = known["ids"].combine_chunks()
        packed = to_binary(
            lists.flatten().to_numpy().astype(self.id_type), lists.value_lengths()
        )
        words = pc.split_pattern(questions["words"].combine_chunks(), " ")
        places = pc.index_in(words.flatten(), known["word"].combine_chunks())
        ids, counts = flatten(packed.take(places), self.id_type)
        n_words = words.value_lengths().to_numpy()
        bucket, sender = np.divmod(
            questions["route"].to_numpy(), self.blocks_per_region
        )
        return pa.table(
            {
                "block": bucket // self._buckets_per_region * self.blocks_per_region
                + sender,
                "bucket": bucket,
                "counts": to_binary(counts.astype(self._count_type), n_words),
                "ids": to_binary(
                    ids,
                    np.diff(lengths_to_offsets(counts)[lengths_to_offsets(n_words)]),
                ),
            }
        )

    def assemble(self, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Each document's ids, from those of its words."""
        rows, words, n_words = self._split(rows)
        answers = answers.sort_by("bucket")
        counts = flatten(answers["counts"], self._count_type)[0]
        known = to_binary(
            flatten(answers["ids"], self.id_type)[0].astype(np.int32), counts
        )
        is_long = self._is_long(words.dictionary)
        short = np.flatnonzero(~is_long)
        long = np.flatnonzero(is_long)
        asked = short[self._sort_into_buckets(words.dictionary.take(short))[2]]
        if len(long):
            known = pa.concat_arrays(
                [known, self._split_long(words.dictionary.take(long))]
            )
        known = known.take(np.argsort(np.concatenate([asked, long])))
        ids, counts = flatten(known.take(words.indices), np.int32)
        n_ids = np.diff(lengths_to_offsets(counts)[lengths_to_offsets(n_words)])
        is_null = rows["text"].is_null().combine_chunks()
        return pa.table(
            {"doc_id": rows["doc_id"], "ids": to_lists(ids, n_ids, is_null)}
        )

    @property
    def _buckets_per_region(self) -> int:
        return _LATTICE_PARTITION_FACTOR * self.blocks_per_region

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(3 * self.max_word_bytes)

    def _is_long(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(words).to_numpy() > self.max_word_bytes

    def _split_long(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as 32-bit integers."""
        splitter = LongWordSplitter(self.table.value, self.merge_order)
        marked = (word.as_py().decode().replace(" ", SPACE_MARK) for word in words)
        return pa.array(
            [np.array(splitter.ids(word), np.int32).tobytes() for word in marked]
        )

    def _split(self, rows: pa.Table) -> tuple[pa.Table, pa.DictionaryArray, np.ndarray]:
        """The rows in a fixed order, all their words, and how many each row has."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [text and unpack(text) for text in rows["text"].to_pylist()]
        data, lengths = flatten(pa.array(texts, pa.binary()))
        is_cut = np.ones(len(data) + 1, bool)
        offsets = lengths_to_offsets(lengths)
        for start in range(0, len(data), SLICE_BYTES):
            part = data[start : start + SLICE_BYTES + 1].astype(np.uint16)
            is_cut[start + 1 : start + len(part)] = ~self.joinable.take(
                part[:-1] << 8 | part[1:]
            )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary(data, np.diff(cuts)).dictionary_encode()
        return rows, words, np.diff(np.searchsorted(cuts, offsets))

    def _sort_into_buckets(
        self, words: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The words as pieces spell them, their buckets, and their order by bucket."""
        marked = pc.replace_substring(words.cast(pa.string()), " ", SPACE_MARK)
        buckets = (Words.whole(words).hashes() % self._buckets_per_region).astype(
            np.uint16
        )
        return marked, buckets.astype(np.int64), np.argsort(buckets, kind="stable")
