"""Queries that run the text operators with production settings on a directory's ``documents`` and ``pages`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.llm import (
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    packing,
    quality,
    warc,
)
from hailway.llm.frames import store
from hailway.llm.ngrams.model import TrigramModel
from hailway.llm.tokens import vocabulary_file
from hailway.operators.joins import lookup_join
from hailway.session import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in 2048-token sequences that match the source distribution."""
    pieces = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), vocabulary_file(VOCABULARY), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag each cluster's canonical document."""
    clusters = near_dedup.near_duplicates(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select("doc_id", "class_id", is_canonical.alias("kept"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram language model trained on 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = TrigramModel.train(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return line_dedup.dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata, resolving revisits to their original responses."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    payload_size = F.octet_length("payload").cast("long")
    records = store(
        warc.read_archives(spark, archive_dir)
        .withColumn("size", payload_size)
        .drop("payload", "url")
    )
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    responses = records.join(referenced_ids, "record_id").select(
        "record_id", F.struct("page_id", "size").alias("response")
    )
    return lookup_join(records, store(responses), {"record_id": "refers_to"}).select(
        "page_id",
        F.coalesce("size", "response.size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("response.page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), report=measures
    )
    base_failed = quality.TOO_SHORT.fails(F.col) | quality.REPETITIVE.fails(F.col)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
