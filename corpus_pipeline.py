"""Build a training data mix from the ``documents`` table of a data directory.

The stages run in sequence, from the cheapest filter to source mixing, each on the previous stage's output. A stage
takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return the ``documents``
schema with ``n_chars`` recomputed; any other column of ``docs`` is dropped. IDs may be null or duplicated, texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymill.checkpoints import snapshot
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.mixing import assign_cyclic_weights, mix_documents
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.quality_rules import clean_documents
from tallymill.llm.queries import SOURCE_WEIGHTS
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null and empty ones."""
    return _select_document_columns(clean_documents(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null and empty texts form a single group.
    """
    return _select_document_columns(
        drop_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of at least 400 bytes or more than 50 words.

    Documents reduced to fewer than 50 words are dropped, consistent with the quality rules. A long benchmark item
    that leaked twice also counts as a duplicated passage, so its documents continue downstream without it. Null
    texts pass through.
    """
    return _select_document_columns(
        remove_repeats(docs, length=400, n_words=51, min_words=50)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null texts pass through."""
    return _select_document_columns(
        drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix, with its ``epoch`` and ``size``. Blank texts are dropped."""
    return _select_document_columns(
        mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)),
        "epoch",
        "size",
    )


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, checkpointing each result as Parquet and deleting it once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.replace_with(result) if checkpoint else snapshot(result)
        docs = checkpoint.rows
    return docs


def _select_document_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        length("text").cast("long").alias("n_chars"),
        *extra_cols
    )
