"""Job entry points for the LLM operators. Jobs read and write Parquet tables, and a rerun overwrites the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm import (
    chat,
    decontamination,
    jaccard,
    main_text,
    mixing,
    near_duplicates,
    quality_rules,
    repair,
    repeats,
    search,
    site_quality,
    toxicity,
    warc,
)
from tallymill.sources.sinks import write_table
from tallymill.sources.text import repartition_small_scan


def write_archives(spark: SparkSession, pages: str, archives: str) -> None:
    """Write pages (page_id, url, html) to a new directory of WARC files, deduplicating payloads."""
    warc.write_warc(_read_input(spark, pages), archives)


def read_archives(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Read a directory of WARC files, resolving revisit records to their original payloads."""
    return write_table(warc.resolve_revisits(warc.read_warc(spark, archives)), output)


def extract_text(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    return write_table(main_text.extract_main_text(_read_input(spark, pages)), output)


def clean(
    spark: SparkSession, documents: str, output: str, min_words: int = 50
) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text in cleaning."""
    return write_table(
        quality_rules.clean_documents(
            _read_input(spark, documents), min_words=min_words
        ),
        output,
    )


def score_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Score documents (doc_id, url, text) by text and site, using a model trained on labels (doc_id, quality)."""
    site_cols = site_quality.url_host("url"), site_quality.url_section("url")
    scored = site_quality.score_quality(
        _read_input(spark, documents),
        _read_labels(spark, labels, "quality"),
        *site_cols,
    )
    return write_table(scored, output)


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Add a toxicity score to each document, using a model trained on labels (doc_id, toxic)."""
    df = _read_input(spark, documents)
    model = toxicity.train_toxicity_model(df, _read_labels(spark, labels, "toxic"))
    return write_table(toxicity.score_toxicity(df, model), output)


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, max_distance: int = 3
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return write_table(
        near_duplicates.drop_near_duplicates(
            _read_input(spark, documents), max_distance=max_distance
        ),
        output,
    )


def remove_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    length: int = 400,
    n_words: int = 0,
) -> DataFrame:
    """Remove all repeated substrings of the given byte length, or of the given word count if set."""
    return write_table(
        repeats.remove_repeats(_read_input(spark, documents), length, n_words=n_words),
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item (item_id, text)."""
    return write_table(
        decontamination.drop_contaminated(
            _read_input(spark, documents), _read_input(spark, benchmark)
        ),
        output,
    )


def mix(
    spark: SparkSession, documents: str, weights: str, output: str, share: float = 1.0
) -> DataFrame:
    """Upsample or downsample document sources to match their target weights (source, weight)."""
    return write_table(
        mixing.mix_documents(
            _read_input(spark, documents), _read_input(spark, weights), share=share
        ),
        output,
    )


def format_chats(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Replay a log of chat events into training texts with loss masks."""
    return write_table(chat.format_conversations(spark.read.parquet(events)), output)


def repair_chats(spark: SparkSession, conversations: str, output: str) -> DataFrame:
    """Repair conversations (conv_id, turn, role, text). Writes the edits, report and conversations tables."""
    edits = write_table(
        repair.plan_repairs(spark.read.parquet(conversations)), f"{output}/edits"
    )
    write_table(repair.build_repair_report(edits), f"{output}/report")
    return write_table(repair.apply_repairs(edits), f"{output}/conversations")


def search_documents(
    spark: SparkSession, documents: str, queries: str, output: str, k: int = 50
) -> DataFrame:
    """Find the top k documents by BM25 score for each query (item_id, text)."""
    return write_table(
        search.search(_read_input(spark, documents), spark.read.parquet(queries), k),
        output,
    )


def group_similar(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Cluster documents by shingle Jaccard similarity, labelling each connected component with its smallest id."""
    config = jaccard.JaccardConfig(shingle_words, min_percent)
    return write_table(
        jaccard.find_jaccard_groups(_read_input(spark, documents), config), output
    )


def list_similar(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Find all pairs of distinct texts that meet the Jaccard threshold. Writes the members and links tables."""
    similar = jaccard.jaccard_join(
        _read_input(spark, documents), jaccard.JaccardConfig(shingle_words, min_percent)
    )
    write_table(similar.members, f"{output}/members")
    return write_table(similar.links, f"{output}/links")


JOBS = (
    write_archives,
    read_archives,
    extract_text,
    clean,
    score_quality,
    score_toxicity,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    mix,
    format_chats,
    repair_chats,
    search_documents,
    group_similar,
    list_similar,
)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(path))


def _read_labels(spark: SparkSession, path: str, label_col: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", col(label_col).alias("label"))
