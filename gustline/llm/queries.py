"""Queries that run each operator with its production settings on a full table in a corpus folder.

The folder has one Parquet file or directory `NAME.parquet` for each of `documents` (doc_id, text, lang, source,
n_chars), `pages` (page_id, url, html), `embeddings` (vec_id, embedding) and `benchmark` (item_id, text).
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from gustline.llm import warc
from gustline.llm.decontamination import find_contamination
from gustline.llm.embedding_duplicates import find_similar_vectors
from gustline.llm.language_id import fit_languages, identify_languages
from gustline.llm.licenses import scan_licenses
from gustline.llm.near_duplicates import ChosenPath, find_near_duplicates
from gustline.llm.packing import pack_documents
from gustline.llm.pii.patterns import STRICT_PATTERNS, PII_KINDS
from gustline.llm.pii.redaction import find_personal_data
from gustline.llm.token_counts import count_tokens
from gustline.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE_ANCHOR,
    classify_urls,
    word_patterns,
)
from gustline.sources.archive import table_path
from gustline.storage.scratch import scratch_folder

# Reference DuckDB SQL for the queries that need no model or tokenizer. Assumes the tables have unique ids.
SQL_FOLDER = Path(__file__).parent / "sql"

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 2048

# Crawl policy by host and path, and keywords that flag gambling, adult, spam and advertising URLs.
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
BLOCKED_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "spam",
    "ads",
    "adserver",
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def default_tokenizer() -> str:
    """Return the production tokenizer's path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80 percent of their two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), ChosenPath(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to the keyword blocklist."""
    verdicts = {SITE_ANCHOR + rule: verdict for rule, verdict in SITE_RULES.items()}
    verdicts |= dict.fromkeys(word_patterns(BLOCKED_WORDS), BLOCK)
    rules_df = spark.createDataFrame(
        pa.table({"pattern": list(verdicts), "verdict": list(verdicts.values())})
    )
    classified_df = classify_urls(
        read_corpus_table(spark, folder, "pages").select("page_id", "url"), rules_df
    )
    pattern = col("pattern")
    rule = when(
        pattern.startswith(SITE_ANCHOR), substr(pattern, lit(len(SITE_ANCHOR) + 1))
    )
    return classified_df.select(
        "page_id", "host", "path", rule.alias("rule"), "verdict", "pattern"
    )


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate them, and read back the resulting records."""
    scratch_dir = scratch_folder(spark, "archives")
    crawled_dir = f"{scratch_dir}/crawled"
    deduplicated_dir = f"{scratch_dir}/deduplicated"
    warc.write_archives(read_corpus_table(spark, folder, "pages"), crawled_dir)
    warc.deduplicate_archives(spark, crawled_dir, deduplicated_dir)
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, deduplicated_dir, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by kind and then start offset."""
    kinds = lit(list(PII_KINDS))
    sortable_spans = transform(
        spans,
        lambda span: struct(
            array_position(kinds, span["kind"]).alias("rank"),
            span["start"].alias("start"),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        ),
    )
    return array_join(sort_array(sortable_spans)["text"], ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII spans, plus all detected spans."""
    pii_df = find_personal_data(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    kinds = certain_spans["kind"]
    return pii_df.select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in STRICT_PATTERNS
        ),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link and cluster vectors with a cosine similarity of at least 0.9."""
    return find_similar_vectors(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_corpus_table(spark, folder, "documents"),
        default_tokenizer(),
        END_OF_DOCUMENT,
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the 2048-token context window."""
    counts_df = count_tokens(
        read_corpus_table(spark, folder, "documents"), default_tokenizer()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, with its statements as comma-separated `license:start:end` entries."""
    scanned_df = scan_licenses(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    statements = transform(
        "findings",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scanned_df.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("findings").cast("bigint").alias("n_statements"),
        array_join(statements, ",").alias("statements"),
        array_max("findings.saved_bytes").alias("saved_bytes"),
        size(flatten("findings.differences")).cast("bigint").alias("n_differences"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with benchmark items, with a digest of the matched item ids."""
    docs_df = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        docs_df, read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(sorted_item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 25 percent `held_out` evaluation split from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_languages(docs_df.filter(~col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
