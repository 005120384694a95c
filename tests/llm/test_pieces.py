import random
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from traitmill.llm import queries
from traitmill.llm.documents import get_tokenizer_path
from traitmill.llm.piece_lattice import PieceTable
from traitmill.llm.pieces import decode, encode_documents
from traitmill.sources.tables import read_whole_table

TEXTS = [generate_prose(seed, 40, lang) for seed in range(100) for lang in SYLLABLES]


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(get_tokenizer_path("piece_bpe_32k.model"))


def write_unigram_model(path, pieces, byte_fallback):
    """Write a unigram model protobuf with synthetic scores for the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    entries = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    entries += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    # Multiples of 1/64 sum exactly, even in float32.
    entries += [encode_piece(text, -rng.randrange(200, 900) / 64, 1) for text in pieces]
    trainer_spec = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x18, 1, 0x20, 0])
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


def test_unigram_token_ids_match_sentencepiece(spark, table, tmp_path):
    path = write_unigram_model(
        tmp_path / "unigram.model", [piece for piece, _, _ in table.pieces], True
    )
    texts = [
        *TEXTS,
        *(text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 1000),
    ]
    # Use more than 128 blocks so that the input spans two regions.
    docs = make_documents(spark, texts)
    actual = collect_by_id(
        encode_documents(docs, PieceTable.load(path), block_bytes=1200)
    )
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert [actual[i].ids for i in range(len(texts))] == expected


def test_merge_order_token_ids_match_bpe_model(spark, table, data_dir):
    texts = [
        *TEXTS,
        *(text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 1000),
    ]
    texts += [char * n + "the end" for n in range(1, 70) for char in " -=.a"]
    texts += [
        doc.text or ""
        for doc in read_whole_table(spark, data_dir, "documents").take(100)
    ]
    actual = collect_by_id(
        encode_documents(make_documents(spark, texts), table, merge_order=True)
    )
    expected = SentencePieceProcessor(model_proto=table.model).encode(texts)
    assert [text for i, text in enumerate(texts) if actual[i].ids != expected[i]] == []


@pytest.mark.parametrize("merge_order", [False, True])
def test_token_ids_for_long_repeated_runs_match_sentencepiece(
    spark, table, tmp_path, merge_order
):
    if not merge_order:
        pieces = [piece for piece, _, _ in table.pieces]
        table = PieceTable.load(
            write_unigram_model(tmp_path / "unigram.model", pieces, True)
        )
    texts = [
        f"so {pattern * n} 😀 ends"
        for pattern in ("a", "-", " ", "the", "ста")
        for n in (1025, 2501)
    ]
    actual = collect_by_id(
        encode_documents(make_documents(spark, texts), table, merge_order)
    )
    expected = SentencePieceProcessor(model_proto=table.model).encode(texts)
    assert [
        i for i, token_ids in enumerate(expected) if actual[i].ids != token_ids
    ] == []


def test_unknown_character_maps_to_unk_id_without_byte_fallback(spark, tmp_path):
    small_table = PieceTable.load(
        write_unigram_model(tmp_path / "small.model", ["▁", "a"], False)
    )
    assert encode_documents(
        make_documents(spark, ["a汉"]), small_table
    ).first().ids == [3, 4, 0]


def test_segmentation_maximizes_total_score(spark, table):
    score_by_piece = {piece: score for piece, _, score in table.pieces}
    score_by_id = {token_id: score for _, token_id, score in table.pieces}
    for row in encode_documents(make_documents(spark, TEXTS[:9]), table).collect():
        text, best_scores = "▁" + TEXTS[row.doc_id].replace(" ", "▁"), [0.0]
        for end in range(1, len(text) + 1):
            candidates = [
                best_scores[start] + score_by_piece[text[start:end]]
                for start in range(end)
                if text[start:end] in score_by_piece
            ]
            best_scores.append(max(candidates, default=best_scores[-1]))
        assert sum(
            score_by_id.get(token_id, 0) for token_id in row.ids
        ) == pytest.approx(best_scores[-1])


def test_edge_case_rows_round_trip(spark, table):
    texts = [*EDGE_CASE_TEXTS, "я" * 3000, " " * 3000, "one", "one", "two"]
    doc_ids = [*range(len(texts) - 3), 3, None, None]
    docs = add_conflicting_columns(
        make_documents(spark, texts, doc_ids), "block", "ids", "word"
    )
    encoded_df = encode_documents(docs, table, max_word_bytes=101)
    rows = encoded_df.withColumn("text", decode("ids", table)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(doc_ids, texts)
    )
    processor = SentencePieceProcessor(model_proto=table.model)
    assert all(processor.decode(row.ids) == row.text for row in rows if row.ids)
    assert encode_documents(docs.limit(0), table).collect() == []


def test_worst_case_max_length_words_do_not_overflow_path_cost(spark, table):
    texts = ["q" * 5000, "z" * 1023 + "я" * 600, " " * 5000]
    encoded_df = encode_documents(make_documents(spark, texts), table)
    decoded = collect_by_id(encoded_df.withColumn("text", decode("ids", table)))
    assert [decoded[i].text for i in range(len(texts))] == texts
    with pytest.raises(ValueError, match="too long"):
        encode_documents(make_documents(spark, texts), table, max_word_bytes=2**30)


def test_texts_lookup_requests_and_responses_are_each_shuffled_once(
    spark, table, data_dir
):
    encoded_df = encode_documents(read_whole_table(spark, data_dir, "documents"), table)
    encoded_df.toArrow()
    plan = get_physical_plan(encoded_df).partition("== Initial Plan ==")[0]
    assert plan.count(" Exchange hashpartitioning") - plan.count("ReusedExchange") == 3


@pytest.mark.parametrize("flood_id", [0, None])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, table, flood_id):
    doc_ids = [flood_id if i % 3 == 0 else i for i in range(300)]
    texts = [TEXTS[doc_id or 0] for doc_id in doc_ids]
    docs = make_documents(spark, texts, doc_ids).repartition(6)
    encoded_df = encode_documents(docs, table, block_bytes=20_000)
    rows = encoded_df.select(
        "doc_id", decode("ids", table), spark_partition_id()
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(zip(doc_ids, texts))
    assert (
        max(
            Counter(
                partition_id for doc_id, _, partition_id in rows if doc_id == flood_id
            ).values()
        )
        < 50
    )


def test_encodes_input_with_only_null_and_empty_texts(spark, table):
    actual = collect_by_id(encode_documents(make_documents(spark, [None, ""]), table))
    assert [actual[0].ids, actual[1].ids] == [None, []]


def test_decode_handles_control_and_invalid_token_ids(spark, table):
    df = spark.createDataFrame(
        [([1, 264, 2],), ([-5, None, 10**6],), ([258],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(decode("ids", table)).collect()] == [
        "a",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_query_decodes_every_document(spark, data_dir):
    actual = collect_by_id(queries.sentence_pieces(spark, data_dir).drop("ids"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "text IS NOT NULL"
    )
    for doc in docs.collect():
        assert actual[doc.doc_id].decoded_crc32 == zlib.crc32(doc.text.encode())
