"""Ready jobs over a folder of Parquet tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm.decontamination import leaked_items
from docloom.llm.lexical_search import rank_documents
from docloom.llm.license_scan import find_licenses
from docloom.llm.lm_scoring import score_documents
from docloom.llm.near_dedup import near_duplicates
from docloom.llm.packing import pack_documents
from docloom.llm.quality_rules import judge_quality
from docloom.llm.quality_sampling import sample_by_importance
from docloom.llm.spelling import count_words, group_spellings
from docloom.llm.suffix_dedup import remove_repeats
from docloom.llm.token_files import read_documents, write_documents
from docloom.llm.url_filter import judge_urls
from docloom.llm.warc import archive_pages, read_archives
from docloom.sources.parquet import read_table

#: (host, path, verdict): which parts of the web are taken or left.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes when all are packed into sequences of 1024 token ids."""
    return pack_documents(read_table(spark, root, "documents"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to seekable files and read back from them."""
    stored = read_documents(write_documents(read_table(spark, root, "documents")))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct four-word runs."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=4, percent=80)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return judge_quality(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when repeated strings of 100 bytes are cut out, as counts and a checksum."""
    found = remove_repeats(read_table(spark, root, "documents"), length=100)
    return found.select(
        "doc_id", (F.octet_length("cut.kept") + F.col("cut.n_removed")).alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model of the others; every fifth is held out."""
    return score_documents(read_table(spark, root, "documents"))


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    return sample_by_importance(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages to take, by URL_RULES and by the templates of the addresses they decide."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with their family."""
    return find_licenses(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages written to archives that store equal payloads once, as the records read back from them."""
    records = read_archives(archive_pages(read_table(spark, root, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=20)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The documents' words, each with the frequent form that it is a variant of."""
    return group_spellings(count_words(read_table(spark, root, "documents"), shortest=7, least=2), times=10)
