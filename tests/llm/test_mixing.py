import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallymill.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tallymill.llm.rows import pack_with_row_key
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.builders import generate_text, with_clashing_columns

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def make_weights_df(**weights):
    return make_df(weights.items(), "source string, weight double")


def sum_by_source(plan_df):
    return plan_df.groupBy("source", "source_size", "target").sum("taken")


def test_weights_are_assigned_round_robin_with_nulls_last():
    sources_df = make_df(zip(["b", None, "😀", "￿", "B", "", "b"]), "source string")
    assert_same_rows(
        assign_cyclic_weights(sources_df, (1, 2, 3)),
        zip(["", "B", "b", "￿", "😀", None], [1, 2, 3] * 2),
    )


def test_shortfall_is_redistributed_until_no_source_exceeds_its_cap(as_if_large):
    rows = [(n, "large", 10) for n in range(90)] + [
        (90, "tiny", 10),
        (91, "small", 90),
        (92, "void", None),
    ]
    plan_df = plan_mix(
        make_df(rows, DOC_SIZES_SCHEMA),
        make_weights_df(large=1, small=1, tiny=1, void=1),
    )
    expected = [
        ("large", 900, 700.0, 700),
        ("small", 90, 270.0, 270),
        ("tiny", 10, 30.0, 30),
        ("void", 0, 0.0, 0),
    ]
    assert_same_rows(sum_by_source(plan_df), expected)


def test_unweighted_sources_are_excluded_and_budget_may_exceed_capacity():
    sizes_df = make_df([(1, "a", 5), (2, "b", 100), (3, None, 100)], DOC_SIZES_SCHEMA)
    plan_df = plan_mix(sizes_df, make_weights_df(a=2, b=0, absent=5))
    assert_same_rows(plan_df.select("doc_id", "taken"), [(1, 15), (2, 0), (3, 0)])


def test_plan_is_deterministic_and_truncates_at_most_one_document_per_source(
    as_if_large,
):
    rng = random.Random(0)
    rows = [(n, "hot" if n % 4 else "cold", rng.randrange(2, 50)) for n in range(300)]

    def collect_plan(sizes_df, seed):
        return sorted(
            plan_mix(sizes_df, make_weights_df(hot=2, cold=3), seed=seed).collect()
        )

    plan = collect_plan(make_df(rows, DOC_SIZES_SCHEMA), seed=1)
    assert (
        plan
        == collect_plan(make_df(rows[::-1], DOC_SIZES_SCHEMA).repartition(3), seed=1)
        != collect_plan(make_df(rows, DOC_SIZES_SCHEMA), seed=2)
    )
    assert (
        max(Counter(row.source for row in plan if row.taken % row.size).values()) == 1
    )
    assert {(row.source, row.taken // row.size) for row in plan} == {
        ("hot", 0),
        ("hot", 1),
        ("cold", 2),
        ("cold", 3),
    }


def test_allocations_match_sequential_scan_in_hash_order():
    rng = random.Random(2)
    weights = {"a": 1, "b": 4, "c": 9}
    sizes_df = make_df(
        [(n, rng.choice("aaabbc"), rng.randrange(40)) for n in range(300)],
        DOC_SIZES_SCHEMA,
    )
    sorted_rows = (
        pack_with_row_key(sizes_df)
        .orderBy(xxhash64(lit(7), "row_hash"))
        .select("row.*")
        .collect()
    )
    plan_df = plan_mix(sizes_df, make_weights_df(**weights), seed=7)
    assert_same_rows(
        plan_df.select("doc_id", "taken"),
        plain.compute_mix_allocations(sorted_rows, weights),
    )


def test_cutoff_is_exact_with_duplicate_rows(as_if_large):
    plan_df = plan_mix(
        make_df([(None, "a", 3)] * 40, DOC_SIZES_SCHEMA),
        make_weights_df(a=1),
        share=1.4 + 1 / 120,
    )
    assert Counter(row.taken for row in plan_df.collect()) == {6: 16, 4: 1, 3: 23}


@pytest.mark.parametrize("share, sizes", [(0.5, [10]), (2.25, [20, 20, 5])])
def test_mix_repeats_epochs_and_truncates_at_word_boundary(configure, share, sizes):
    configure(HOT_KEY_ROWS_SETTING, 1)
    text = f" \t{generate_text(0, 3)}\n\n{generate_text(1, 17)}"
    df = make_df(
        [(1, "a", text), (2, "a", None), (3, None, " ")],
        "doc_id bigint, source string, text string",
    )
    df = with_clashing_columns(df)
    mixed_df = mix_documents(df, make_weights_df(a=1), share=share).orderBy("epoch")
    assert mixed_df.columns == [*df.columns, "size"]
    copies = mixed_df.collect()
    assert [(row.epoch, row.size) for row in copies] == list(enumerate(sizes))
    assert all(
        text.startswith(row.text)
        and plain.split_words(row.text) == text.split()[: row.size]
        for row in copies
    )
