"""Queries that run the corpus operators with default parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, length, lit

from traitmill.llm.captures import build_capture_index
from traitmill.llm.documents import text_bytes, get_tokenizer_path
from traitmill.llm.embeddings import find_near_duplicate_vectors
from traitmill.llm.jaccard import JaccardJoin
from traitmill.llm.language import fit_language_model
from traitmill.llm.line_rules import clean_lines
from traitmill.llm.packing import pack_documents
from traitmill.llm.piece_lattice import PieceTable
from traitmill.llm.pieces import decode, encode_documents
from traitmill.llm.quality import classify_quality
from traitmill.llm.sharding import shard_documents
from traitmill.llm.toxicity import fit_severity_model
from traitmill.llm.warc import read_archives, write_archives
from traitmill.runtime import new_scratch_path
from traitmill.sources.tables import read_whole_table


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (out of 16), slot within the shard, size and text checksum."""
    return shard_documents(read_whole_table(spark, data_dir, "documents")).select(
        "doc_id",
        (text_bytes() + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_whole_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cleaning metrics, whether it is retained, and its cleaned length."""
    report = clean_lines(read_whole_table(spark, data_dir, "documents"))
    return report.withColumn("clean_chars", length("clean_text").cast("long")).drop(
        "clean_text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives under `output`, read them back, and index every capture."""
    archive_dir = output or new_scratch_path(spark, "archives")
    write_archives(read_whole_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(
        read_archives(spark, archive_dir, payloads=False)
    ).select(
        *["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
        *["url_key", "captured_at", "position", "capture_number", "n_captures"],
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and decoded-text checksum."""
    vocab = PieceTable.load(get_tokenizer_path("piece_bpe_32k.model"))
    return encode_documents(
        read_whole_table(spark, data_dir, "documents"), vocab
    ).select(
        "doc_id",
        "ids",
        array_size("ids").cast("long").alias("n_pieces"),
        crc32(decode("ids", vocab)).alias("decoded_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_whole_table(spark, data_dir, "documents")).select(
        *["doc_id", "start", "length", crc32("ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset"],
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, component and link count at Jaccard >= 0.8."""
    return JaccardJoin(count_links=True).groups(
        read_whole_table(spark, data_dir, "documents")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (on the `toxic` label scale) and its grade."""
    docs, labels = (
        read_whole_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_severity_model(docs, labels, "toxic").predict(docs)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_whole_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, holding out a fifth from training."""
    docs, labels = (
        read_whole_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    scores = classify_quality(docs, labels.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
