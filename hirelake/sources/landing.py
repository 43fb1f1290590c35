"""Landing-folder sources: one reader per posting format.

Every reader works in batch (``stream=False``, for backfills and ad hoc
reads) and as a Structured Streaming source (``stream=True``), with the same
schema, so the downstream transforms are shared.  A stream knows a file by
its path: once read, a path is not read again even if the file changes.
Spark only remembers paths younger than ``maxFileAge`` (relative to the
newest file seen); the readers default it to ``FILE_MEMORY`` so that landing
history is remembered for years.  The list of remembered paths lives in the
driver, so a landing zone with hundreds of millions of files should archive
old files or shorten this age.  Folders are searched
recursively (postings land under ``YYYY/MM/DD/``); names starting with ``_``
or ``.`` are hidden and skipped, as Spark's file listing does.  Each reader
adds ``path``, the file the row came from, and with ``landing_time`` also
``landed``, when that file was last modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.session import bound_listing_parallelism, read_small_files_together
from hirelake.schemas import BINARY_FILE, RECORD

# File-name globs (case-sensitive) that select PDF and image files.
PDF_GLOB = "*.pdf"
IMAGE_GLOB = "*.{jpg,jpeg,png,tiff,bmp}"
# How long a stream remembers the paths it has read.
FILE_MEMORY = "3650d"
# Listed files that a stream keeps for its next micro-batches before it lists again.
LISTED_AHEAD = 1_000_000
# The same selection as path suffixes, for tables of already-listed files.
PDF_SUFFIXES = [".pdf"]
IMAGE_SUFFIXES = [".jpg", ".jpeg", ".png", ".tiff", ".bmp"]


def source_path() -> Column:
    """The path of the file a row came from, with URL escapes decoded ('+'
    kept as is)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), "\\+", "%2B"))


def _origin(landing_time: bool) -> list[Column]:
    landed = [F.col("_metadata.file_modification_time").alias("landed")] if landing_time else []
    return [source_path().alias("path"), *landed]


def _reader(spark: SparkSession, stream: bool, max_files_per_trigger: int | None):
    bound_listing_parallelism(spark)
    read_small_files_together(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.option("recursiveFileLookup", True)
    if stream:
        reader = reader.option("maxFileAge", FILE_MEMORY).option("maxCachedFiles", LISTED_AHEAD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


#: With this session setting, compressed text files are unpacked, and reading is slower.
COMPRESSED_TEXTS = "spark.hirelake.compressedTexts"
#: Names by which Spark's text reader knows compressed files.
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"


def read_text_folder(spark: SparkSession, folder: str, stream: bool = False,
                     max_files_per_trigger: int | None = None, landing_time: bool = False) -> DataFrame:
    """One row per non-empty file, whatever its extension: ``path`` and
    ``value`` (the whole text, nothing trimmed or split).

    Spark's text reader sets up a Hadoop job for each file, which takes longer
    than reading a posting; its binary reader doesn't, but can't unpack files.
    So a file that is named as compressed and isn't text stops the job, unless the
    session sets ``spark.hirelake.compressedTexts`` to ``true``."""
    reader = _reader(spark, stream, max_files_per_trigger)
    if spark.conf.get(COMPRESSED_TEXTS, "false") == "true":
        return reader.format("text").option("wholetext", True).load(folder).select(*_origin(landing_time), "value")
    df = reader.schema(BINARY_FILE).format("binaryFile").load(folder)
    text = F.col("content").cast("string")
    packed = F.col("path").rlike(COMPRESSED) & ~F.is_valid_utf8(text)
    unread = F.raise_error(F.concat(F.lit(f"set {COMPRESSED_TEXTS} to read "), "path"))
    return df.select(*_origin(landing_time), F.when(packed, unread).otherwise(text).alias("value"))


def read_json_folder(spark: SparkSession, folder: str, stream: bool = False,
                     max_files_per_trigger: int | None = None, multi_line: bool = True,
                     landing_time: bool = False) -> DataFrame:
    """Records of JSON files under the fixed record schema.  Each file is one
    JSON document (``multi_line``): an object gives a row, an array one row
    per element, and an unreadable document one all-NULL row."""
    df = (_reader(spark, stream, max_files_per_trigger).schema(RECORD)
          .option("multiLine", multi_line).format("json").load(folder))
    return df.select(*_origin(landing_time), *[F.col(c) for c in RECORD.fieldNames()])


def read_csv_folder(spark: SparkSession, folder: str, stream: bool = False,
                    max_files_per_trigger: int | None = None, quoted_line_breaks: bool = False,
                    landing_time: bool = False) -> DataFrame:
    """Records of CSV files with a header line, bound to the record schema by
    position; short rows are padded with NULL and extra fields dropped.  With
    ``quoted_line_breaks`` a quoted field may hold line breaks, and ``""`` in it
    means one quote; each file is then read by one task."""
    reader = _reader(spark, stream, max_files_per_trigger).schema(RECORD).option("header", True).option("enforceSchema", True)
    if quoted_line_breaks:
        reader = reader.option("multiLine", True).option("escape", '"')
    df = reader.format("csv").load(folder)
    return df.select(*_origin(landing_time), *[F.col(c) for c in RECORD.fieldNames()])


def read_binary_folder(spark: SparkSession, folder: str, glob: str, stream: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files whose name matches ``glob`` (case-sensitive): ``path``,
    ``modification_time``, ``length`` and ``content``."""
    df = (_reader(spark, stream, max_files_per_trigger).schema(BINARY_FILE)
          .option("pathGlobFilter", glob).format("binaryFile").load(folder))
    return df.select(source_path().alias("path"), F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def document_kind(path: Column) -> Column:
    """PDF or IMAGE by a path's (case-sensitive) extension, else NULL."""
    is_pdf = F.lit(False)
    for s in PDF_SUFFIXES:
        is_pdf = is_pdf | path.endswith(s)
    is_image = F.lit(False)
    for s in IMAGE_SUFFIXES:
        is_image = is_image | path.endswith(s)
    return F.when(is_pdf, "PDF").when(is_image, "IMAGE")


def select_documents(files: DataFrame) -> DataFrame:
    """Keep listed binary files that are PDFs or images and tag them with
    ``kind`` PDF or IMAGE; others are skipped."""
    return (files.select("path", "modification_time", "length", "content", document_kind(F.col("path")).alias("kind"))
            .where(F.col("kind").isNotNull()))
