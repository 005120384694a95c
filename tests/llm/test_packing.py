import math
import re
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import packing, queries
from traitmill.llm.bm25 import CorpusStatistics, ShardIndex
from traitmill.llm.byte_pairs import BytePairEncoder, read_byte_vocabulary
from traitmill.llm.documents import get_tokenizer_path
from traitmill.llm.packing import pack_documents, build_padded_sequences
from traitmill.llm.retrieval import CorpusIndex


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(
        read_byte_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("at's 1.\n\té\xa0\x85 я汉😀\x1c", max_size=40), max_size=5
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    token_ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(token_ids, lengths.cumsum())[:-1]]
    assert actual == [ids_of(text) for text in texts]


@pytest.mark.parametrize(
    "texts",
    [
        [
            "<|endoftext|>",
            None,
            "a  <|endoftext|> b",
            "",
            "é<|endoftext|><|endoftext|>'s",
            "plain",
        ],
        ["ends in <|endof", "text|> begins"],
    ],
)
def test_added_token_within_text_encodes_to_single_id(encoder, ids_of, texts):
    token_ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(token_ids, lengths.cumsum())[:-1]]
    assert actual == [ids_of(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_shard_scores_use_global_corpus_statistics(spark):
    texts = [" ".join(f"w{i * step % 97}" for step in range(i % 9)) for i in range(300)]
    term_freqs = [Counter(re.findall(r"\w+", text)) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def compute_bm25(query, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            w: math.log(1 + (300 - doc_freqs[w] + 0.5) / (doc_freqs[w] + 0.5))
            for w in query
        }
        return sum(idf[w] * 2.2 * tf[w] / (tf[w] + length_norm) for w in query)

    index = ShardIndex(
        pa.array(texts[:150]), CorpusStatistics.of(make_documents(spark, texts))
    )
    for seed in (0, 8, 77):
        expected = np.delete(
            [compute_bm25(term_freqs[seed], tf) for tf in term_freqs[:150]], seed
        )
        np.testing.assert_allclose(
            np.delete(index.scores(seed), seed), expected, rtol=1e-5
        )


def test_related_documents_are_packed_together(spark):
    langs = [*SYLLABLES] * 60
    docs = make_documents(
        spark, [generate_prose(seed, 60, lang) for seed, lang in enumerate(langs)]
    )
    langs_by_sequence = defaultdict(set)
    for piece in pack_documents(docs).collect():
        langs_by_sequence[piece.sequence_id].add(langs[piece.doc_id])
    assert (
        len(langs_by_sequence) > 15
        and sum(len(lang_set) > 1 for lang_set in langs_by_sequence.values()) <= 2
    )


def test_seed_retrieves_its_duplicate_across_shards(spark):
    texts = [" ".join(f"t{i % 60}w{word}" for word in range(30)) for i in range(120)]
    # Each document exceeds the window, so it seeds the next retrieval. A shard holds about four.
    pieces = pack_documents(
        make_documents(spark, texts), window=16, shard_bytes=2000
    ).collect()
    doc_starts = sorted(
        (p.sequence_id, p.offset, p.doc_id % 60) for p in pieces if p.start == 0
    )
    assert (
        sum(prev[2] == curr[2] for prev, curr in zip(doc_starts, doc_starts[1:])) >= 54
    )


def test_sharded_packing_matches_single_index_when_hits_are_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 2)
    docs = make_documents(
        spark, [generate_prose(seed % 50, 20 + seed % 50) for seed in range(60)]
    )
    assert to_sorted_tuples(pack_documents(docs, shard_bytes=2000)) == to_sorted_tuples(
        pack_documents(docs)
    )


def test_each_token_of_edge_case_documents_is_packed_exactly_once(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed) for seed in range(40))]
    docs = add_conflicting_columns(
        make_documents(spark, texts), "shard", "ids", "offset"
    )
    pieces_df = pack_documents(docs, window=64, shard_bytes=30_000)
    rows = pieces_df.collect()
    sequences = collect_by_id(build_padded_sequences(pieces_df, 64, 9), "sequence_id")
    tokens_by_doc = defaultdict(list)
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        input_ids = sequences[piece.sequence_id].input_ids
        tokens_by_doc[piece.doc_id] += input_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)
    }
    for sequence_id, length in sequence_lengths(rows).items():
        assert sequences[sequence_id].input_ids[length:] == [9] * (64 - length)
    assert to_sorted_tuples(
        pack_documents(docs.coalesce(1), window=64, shard_bytes=30_000)
    ) == to_sorted_tuples(pieces_df)
    assert pack_documents(docs.limit(0)).collect() == []


def test_heavily_duplicated_rows_are_packed_in_batches(spark, ids_of):
    docs = make_documents(
        spark, [generate_prose(0, 10)] * 400, [3] * 200 + [None] * 200
    )
    pieces = pack_documents(docs, window=100, shard_bytes=10_000).collect()
    assert sequence_lengths(pieces).total() == 400 * (
        len(ids_of(generate_prose(0, 10))) + 1
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == {
        3: 200,
        None: 200,
    }


def test_query_checksums_and_padding(spark, data_dir, ids_of):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*ids_of(doc.text), 1], "<u4") for doc in docs
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2048 * len(lengths)
    )
    assert max(lengths.values()) == 2048


def test_large_shard_is_encoded_in_small_batches(encoder, ids_of):
    text = generate_prose(0, 400)
    encoder_spy = Mock(wraps=encoder)
    texts = pa.array([text] * (2**23 // len(text.encode())))
    token_ids, lengths = packing._encode(encoder_spy, texts, 1)
    assert (token_ids.reshape(len(texts), -1) == [*ids_of(text), 1]).all()
    assert list(lengths) == [len(ids_of(text)) + 1] * len(texts)
    assert (
        max(call.args[0].nbytes for call in encoder_spy.encode.call_args_list)
        < texts.nbytes / 3
    )


def test_search_runs_one_scoring_task_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    encoded_one = lit(np.int32(1).tobytes())
    terms_df = spark.range(0, 200, 1, 2 * n_cores + 8).toDF("row")
    terms_df = terms_df.withColumns({"terms": encoded_one, "repeats": encoded_one})
    corpus_stats = CorpusStatistics(np.ones(2**20, np.float32), 200, 200, 200)
    index = CorpusIndex(terms_df, np.arange(200), corpus_stats)
    tracker = spark.sparkContext.statusTracker()
    hits = index.best_unused(np.array([0, 1]), np.arange(200) % 50 < 49, 3)
    assert hits.tolist() == [[49, 99, 149]] * 2
    scoring_stage_id = min(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    )
    assert tracker.getStageInfo(scoring_stage_id).numTasks == n_cores
