"""Queries that run each operator on its full input table in a data directory (see :mod:`tallymill.llm.tables`).

Every query takes ``(spark, data_dir)``. If the output of a query ``name``, or its leading columns, can be expressed in
SQL, the adjacent ``NAME_SQL`` constant holds a DuckDB reference query, and the tests compare the two.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tallymill.checkpoints import materialize, scratch_path
from tallymill.llm.decontamination import flag_contaminated
from tallymill.llm.fitting import is_held_out
from tallymill.llm.jaccard import JaccardConfig, find_jaccard_groups
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from tallymill.llm.near_duplicates import find_near_duplicate_groups
from tallymill.llm.quality_rules import evaluate_quality_rules
from tallymill.llm.repeats import split_around_spans, with_repeated_spans, remove_spans
from tallymill.llm.search import Bm25, search
from tallymill.llm.site_quality import score_quality
from tallymill.llm.tables import read_table
from tallymill.llm.toxicity import score_toxicity, train_toxicity_model
from tallymill.llm.warc import read_warc, resolve_revisits, write_warc

SOURCE_WEIGHTS = (1, 2, 3)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and best-matching benchmark item."""
    flagged = flag_contaminated(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = get("leaks", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_leaks"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes covered by repeated 400-byte substrings in each document, and hash the remaining bytes.

    A passage of more than 50 short words can be under 400 bytes, so ``has_repeated_passage`` flags repeats by word
    count. ``has_repeat`` is true if either rule matches, and ``text`` has the spans from both rules removed.
    """
    spans, text = col("byte_spans"), col("text")
    remaining_text = array_join(
        split_around_spans(text, spans).cast("array<string>"), ""
    )
    return with_repeated_spans(_texts(spark, data_dir), length=400, n_words=51).select(
        "doc_id",
        zeroifnull(octet_length(text)).cast("long").alias("n_bytes"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remaining_text, 256).alias("kept_sha256"),
        (size("word_spans") > 0).alias("has_repeated_passage"),
        (size("spans") > 0).alias("has_repeat"),
        remove_spans(text, col("spans")).alias("text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    texts = _texts(spark, data_dir)
    scored = score_toxicity(
        texts,
        train_toxicity_model(texts, _read_training_labels(spark, data_dir, "toxic")),
    )
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes)
    plan = plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives in a scratch directory."""
    archive_dir = scratch_path(spark, "warc")
    write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    columns = [
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    resolved = resolve_revisits(read_warc(spark, archive_dir, columns))
    refers_to = col("original_page_id").alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, first_value(page_id) OVER latest_first AS latest,
           strlen(payload) >= 1000 AND row_number() OVER latest_first > 1 AS is_revisit
    FROM payloads WINDOW latest_first AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST))
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM ranked
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the supporting metrics."""
    return evaluate_quality_rules(_texts(spark, data_dir)).drop("text", "clean_text")


RULE_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three_words
    FROM placed WINDOW later AS (PARTITION BY row ORDER BY place)),
repeated AS (SELECT * FROM windows QUALIFY count(three_words) OVER (PARTITION BY row, three_words) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY row)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is used as host and ``lang`` as path."""
    documents = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "quality")
    scored = score_quality(documents, labels, host="source", path="lang")
    held_out = is_held_out("doc_id").alias("held_out")
    return scored.select(
        "doc_id", "kept", "score", "text_score", "host_prior", "path_prior", held_out
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return search(
        _texts(spark, data_dir), items, k=50, scoring=Bm25(k1_tenths=20, b_percent=50)
    )


BENCHMARK_MATCHES_SQL = rf"""
WITH texts AS (SELECT row_number() OVER () AS row, doc_id, {_TERMS_SQL} AS terms FROM documents),
corpus AS (SELECT count(*) AS n, sum(len(terms))::BIGINT AS total FROM texts WHERE len(terms) > 0),
postings AS (
    SELECT *, count(*) AS tf
    FROM (SELECT row, doc_id, 50 + 50 * len(terms) * n // total AS m, unnest(terms) AS term FROM texts, corpus)
    GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n),
asked AS (SELECT DISTINCT item_id, text, unnest({_TERMS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, text, row, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the smallest id in its component at 85% Jaccard similarity."""
    return find_jaccard_groups(
        _texts(spark, data_dir), JaccardConfig(shingle_words=4, min_percent=85)
    )


SHINGLE_GROUPS_SQL = rf"""
WITH RECURSIVE
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS set
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_LOWERED_SQL} AS text FROM documents))),
shingles AS (SELECT row, len(set) AS n, unnest(set) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.row, other.row AS linked FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.row, other.row, one.n, other.n HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))),
reached AS (SELECT row, doc_id FROM sets UNION SELECT linked, doc_id FROM reached JOIN links USING (row))
SELECT sets.doc_id, len(set) AS n_shingles, component_id
FROM sets JOIN (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row) USING (row)
"""


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return labels.select("doc_id", col(kind).alias("label"))
