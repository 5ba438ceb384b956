from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss
from tests.llm.builders import (
    EDGE_CASE_TABLES,
    generate_text,
    with_clashing_columns,
    write_tables,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_ID = -(2**63)

EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [4, 4, 4, None, 5, MIN_ID],
    "simhash_near_dedup": [1, 4, 4, None, 5, 6, 7, MIN_ID],
    "suffix_array_dedup": [1, 2, 3, 4, None, None, 5, MIN_ID],
    "decontamination": [1, 2, 3, 4, 4, 4, None, None, 5, 6, 7],
    "source_mixing": [4, 4, 4, None, 7, MIN_ID] * 3 + [5],
}


def test_each_stage_is_applied_to_previous_stage_output(spark, tmp_path):
    original = generate_text("original", 2000)
    passage = generate_text("passage", 70)
    benchmark_item = generate_text("item", 25)
    texts = {
        1: f"Home | News\n{generate_text(1, 100)}",
        2: " | ".join(generate_text(2, 100).split()),
        3: original,
        4: f"{original} more",
        5: f"{generate_text(5, 300)}\n{passage}",
        6: f"{passage}\n{generate_text(6, 300)}",
        7: f"{generate_text(7, 100)} {benchmark_item}",
    }
    documents = [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()]
    mixed_df = corpus_pipeline.run_pipeline(
        spark,
        write_tables(tmp_path, documents=documents, benchmark=[(1, benchmark_item)]),
    )
    simulate_executor_loss(spark)
    expected = {
        1: generate_text(1, 100),
        3: original,
        5: f"{generate_text(5, 300)}\n",
        6: f"\n{generate_text(6, 300)}",
    }
    assert_same_rows(
        mixed_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected.items()],
    )


def test_shared_passage_over_fifty_words_is_removed_regardless_of_byte_length(
    spark, empty_corpus
):
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 51), ("b", 50)]
    )
    texts = [
        f"{generate_text(1, 49)} {long_passage} one",
        f"{generate_text(2, 48)} {long_passage} two",
        f"five {short_passage} six",
        f"seven {short_passage}",
        "few",
    ]
    documents_df = make_df(
        [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, documents_df, empty_corpus
    )
    # Removing the passage leaves the second document with 49 words, below the 50-word minimum.
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(0, f"{generate_text(1, 49)}  one"), *list(enumerate(texts))[2:]],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus, name, stage):
    result_df = stage(
        spark,
        with_clashing_columns(
            make_df(EDGE_CASE_TABLES["documents"], SCHEMAS["documents"])
        ),
        odd_corpus,
    )
    assert result_df.columns == COLUMNS + ["epoch", "size"] * (name == "source_mixing")
    id_counts = Counter(row.doc_id for row in result_df.collect())
    if name == "source_mixing":
        # Whether the one-word document falls before its source's cutoff depends on the random sampling order.
        id_counts.pop(6, None)
    assert id_counts == Counter(EXPECTED_EDGE_CASE_IDS[name])


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
