"""Turn raw documents into packed training sequences: filter, deduplicate lines and documents, mix and pack.

Each stage takes the session, the previous stage's output and the dataset directory. All but the last return the
``documents`` columns and pass through any extra columns, regardless of name. Null ids and sources are treated as
regular values, texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.llm import line_dedup, mixing, near_dedup, packing, quality
from hailway.llm.frames import store
from hailway.llm.queries import END_ID, SOURCE_WEIGHTS, VOCABULARY, read_table
from hailway.llm.tokens import vocabulary_file
from hailway.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail; duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Texts that were already null or blank are kept, and rows with the same id and text
    get the same result.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    filtered_df = deduped_df.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    result_df = filtered_df.select(
        F.col("original").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return result_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and blank texts form one group, null ids sort last, and identical rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled copies keep the original id.

    Texts with no words are dropped, and each duplicate row counts towards its source.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments, each with its token ids and their checksum.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    """
    return packing.pack_documents(docs, vocabulary_file(VOCABULARY), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, one row each")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session(), args.folder), pad_id=END_ID
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
