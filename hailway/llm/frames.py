"""Column expressions and DataFrame helpers shared by the text operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailway.session import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEATS_PER_ARRAY = 4096


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(text: Column) -> Column:
    """Return a 128-bit text hash for use as a join key; 64 bits would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def char_count(utf32: Column) -> Column:
    """Count the code points in UTF-32 encoded text."""
    return F.shiftright(F.octet_length(utf32), 2)


def char_slice(utf32: Column, start: Column, length: Column) -> Column:
    """Slice UTF-32 text by zero-based code point index, avoiding the linear scan that slicing a string requires."""
    return F.substring(utf32, start * 4 + 1, length * 4)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at each use in a lambda or CASE."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def doc_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders rows by ``doc_id`` (nulls last), then by ``tie_breakers``."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the text ``digest`` and the original ``row``, nested in a struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        digest(text_or_empty("text")).alias("digest"),
        F.struct("*").alias("row"),
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``, without building large arrays."""
    last = F.col(count_col).cast("long") - 1
    first = F.col(index_col)
    return (
        df.filter(last >= 0)
        .withColumn(
            index_col, F.explode(F.sequence(F.lit(0), last, F.lit(_REPEATS_PER_ARRAY)))
        )
        .withColumn(
            index_col,
            F.explode(
                F.sequence(first, F.least(first + (_REPEATS_PER_ARRAY - 1), last))
            ),
        )
    )


def deduplicate_flagged_rows(
    df: DataFrame, keys: Sequence[str], has_duplicates: Column
) -> DataFrame:
    """Deduplicate the rows flagged by ``has_duplicates`` on ``keys``. Other rows pass through without a shuffle."""
    has_duplicates = has_duplicates.eqNullSafe(True)
    return df.filter(~has_duplicates).unionByName(
        df.filter(has_duplicates).dropDuplicates(list(keys))
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint ``df`` as Parquet to a new shared ``path`` and read it back, so the data survives executor loss.

    The upstream shuffle files are no longer needed after the write, so Spark is configured to delete them immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store_compacted(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large shuffle with one file per core, avoiding a tiny file per task."""
    return store(df.repartition(df.sparkSession.sparkContext.defaultParallelism))
