"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last return
the `documents` schema. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from gustline.llm.decontamination import drop_contaminated
from gustline.llm.language_id import fit_languages, identify_languages
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.packing import pack_documents
from gustline.llm.pii.redaction import redact_personal_data
from gustline.llm.queries import END_OF_DOCUMENT, default_tokenizer, read_corpus_table
from gustline.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that match no known language.

    Null texts and texts with no letters are also dropped. A null `lang` does not exclude a row and is not filled in.
    """
    classified = identify_languages(docs.select(*DOCUMENT_COLUMNS), fit_languages(docs))
    return classified.filter(~col("rejected")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the lowest ID.

    Blank texts and rows with a null ID are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5 percent benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped, and rows without PII are unchanged."""
    redacted = redact_personal_data(
        docs.select(*DOCUMENT_COLUMNS, col("text").alias("original"))
    )
    n_chars = when(col("text") != col("original"), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into chunks of `ids`, each with a checksum and its position in a 4096-token sequence."""
    packed = pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
