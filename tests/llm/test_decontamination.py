import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.filesystem import HadoopPath
from tallymill.llm import bloom, decontamination
from tallymill.llm.alignment import smith_waterman
from tallymill.llm.decontamination import drop_contaminated, flag_contaminated
from tests.builders import collect_column, make_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns

ITEM = generate_text("item", 30).split()
LONG_ITEM = generate_text("long item", 300).split()
BENCHMARK = [
    (1, " ".join(ITEM)),
    (2, " ".join(LONG_ITEM)),
    (3, "yes no"),
    (4, None),
    (None, "天地玄黄宇宙洪荒日月盈昃"),
]

EDITED_COPIES = {
    "verbatim": ITEM,
    "other case and punctuation": [f"“{word.upper().strip('.')}”,\n" for word in ITEM],
    "every fourth word changed": [
        word if i % 4 else "other" for i, word in enumerate(ITEM, start=1)
    ],
    "words added": [
        f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(ITEM)
    ],
    "words left out": [word for i, word in enumerate(ITEM) if i % 5 != 2],
    "clauses swapped": ITEM[20:] + ITEM[:20],
    "a tiny item of rare words": ["quokka", "zugzwang"],
    "part of a long item": LONG_ITEM[100:125],
    "a script without spaces": ["曰天地玄黄，宇宙洪荒。日月盈昃也"],
}
UNCONTAMINATED_CASES = {
    "a phrase": ITEM[:7],
    "the same words in another order": ITEM[::-1],
    "a tiny item of common words": ["yes", "no", "no", "yes"] * 5,
}


def make_benchmark_df():
    return make_df(
        [*BENCHMARK, (5, "Quokka? Zugzwang!")], "item_id bigint, text string"
    )


@settings(max_examples=200)
@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_smith_waterman_matches_reference(item, passage):
    score, start, stop = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == plain.local_alignment_score(item, passage)
        == plain.local_alignment_score(item, passage[start:stop])
    )


def test_flags_edited_copies_but_not_incidental_overlap():
    cases = EDITED_COPIES | UNCONTAMINATED_CASES
    texts = [
        f"{generate_text(name, 500)} {' '.join(words)} {generate_text(name[::-1], 40)}"
        for name, words in cases.items()
    ]
    rows_by_case = dict(
        zip(
            cases,
            flag_contaminated(make_documents_df(texts), make_benchmark_df())
            .orderBy("doc_id")
            .collect(),
        )
    )
    assert {name for name, row in rows_by_case.items() if row.contaminated} == set(
        EDITED_COPIES
    )
    assert rows_by_case["verbatim"].leaks == [(1, 1.0, 500, 30)]
    assert 0.5 < rows_by_case["every fourth word changed"].leaks[0].similarity < 0.7


def test_detects_high_frequency_item_with_saturated_bloom_filter(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "_MAX_BITS", 64)
    leaked_text = " ".join(EDITED_COPIES["every fourth word changed"])
    texts = [
        f"{generate_text(doc_id, 5)} {leaked_text if doc_id % 10 else ''}"
        for doc_id in range(100)
    ]
    clean_df = drop_contaminated(make_documents_df(texts), make_benchmark_df())
    assert sorted(collect_column(clean_df, "doc_id")) == list(range(0, 100, 10))


def test_checks_each_row_independently_of_doc_id():
    leaked_text = " ".join(ITEM)
    fragments = [" ".join(LONG_ITEM[:15]), " ".join(LONG_ITEM[15:30])]
    texts = [leaked_text, leaked_text, "fine", leaked_text, None, "", *fragments]
    documents_df = with_clashing_columns(
        make_documents_df(texts, [1, 1, 1, None, None, 2, 3, 4])
    )
    clean_df = drop_contaminated(
        documents_df, with_clashing_columns(make_benchmark_df())
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, "fine"), (None, None), (2, ""), *zip([3, 4], fragments)],
    )


def test_empty_benchmark_flags_no_documents():
    assert flag_contaminated(
        make_documents_df(["a b c"]), make_benchmark_df().limit(0)
    ).collect() == [(0, "a b c", False, [])]


def test_similarity_ties_are_broken_by_smallest_item_id():
    duplicates_df = make_df(
        [(9, " ".join(ITEM)), (2, " ".join(ITEM).upper())],
        "item_id bigint, text string",
    )
    assert [
        leak.item_id
        for leak in flag_contaminated(
            make_documents_df([" ".join(ITEM)]), duplicates_df
        )
        .first()
        .leaks
    ] == [2, 9]


def test_seeded_search_has_high_recall_against_brute_force_alignment():
    rng = random.Random(0)

    def sample_words(count):
        return rng.choices(range(3000), [1 / rank for rank in range(1, 3001)], k=count)

    edits = {
        "every third changed": lambda i, word: [word] if i % 3 else sample_words(1),
        "every third left out": lambda i, word: [word] if i % 3 else [],
        "one added after every second": lambda i, word: [word, *sample_words(i % 2)],
        "one added after each": lambda i, word: [word, *sample_words(1)],
        "at random": lambda i, word: rng.choice(
            [[], sample_words(1), [word, *sample_words(1)], *[[word]] * 6]
        ),
    }
    items = [sample_words(rng.randrange(14, 40)) for _ in range(20)]
    copies = [
        (
            kind,
            sample_words(20)
            + [token for i, word in enumerate(item, 1) for token in edit(i, word)]
            + sample_words(20),
        )
        for kind, edit in edits.items()
        for item in items
    ]
    documents_df = make_documents_df([" ".join(map(str, copy)) for _, copy in copies])
    benchmark_df = make_df(
        [(0, " ".join(map(str, item))) for item in items], "item_id bigint, text string"
    )
    flags = collect_column(
        flag_contaminated(documents_df, benchmark_df).orderBy("doc_id"), "contaminated"
    )

    leak_counts, flagged_counts = Counter(), Counter()
    for (kind, copy), is_flagged in zip(copies, flags):
        is_leak = any(
            smith_waterman(np.array(item), np.array(copy)).score >= max(len(item), 16)
            for item in items
        )
        assert is_leak or not is_flagged
        leak_counts[kind] += is_leak
        flagged_counts[kind] += is_flagged
    assert all(
        flagged_counts[kind] >= 0.95 * leak_counts[kind] > 0 for kind in edits
    ), (flagged_counts, leak_counts)


def test_long_item_widens_only_its_own_passages_and_passages_are_not_retained(
    spark, monkeypatch, written_snapshots
):
    original_seeded_passages = decontamination._seeded_passages
    passage_lengths = []

    def record_passage_lengths(*args):
        passages = original_seeded_passages(*args)
        passage_lengths.extend(len(row.words) for row in passages.collect())
        return passages

    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    monkeypatch.setattr(decontamination, "_seeded_passages", record_passage_lengths)
    short_item = make_text("s", 20)
    long_item = make_text("l", 2000)
    texts = [
        f"{make_text('a', 1500)} {short_item} {make_text('b', 1500)}",
        f"{short_item} {make_text('c', 300)} {long_item}",
        make_text("d", 900),
    ]
    documents_df = make_df(list(enumerate(texts)), "doc_id bigint, text string")
    flagged_df = flag_contaminated(
        documents_df,
        make_df([(0, short_item), (1, long_item)], "item_id bigint, text string"),
    )
    assert {row.doc_id: row.leaks for row in flagged_df.collect()} == {
        0: [(0, 1.0, 1500, 20)],
        1: [(0, 1.0, 0, 20), (1, 1.0, 320, 2000)],
        2: [],
    }
    assert [length for length in passage_lengths if length > 300] == [2320]
    assert (
        sum(
            HadoopPath(spark, snapshot._path).exists() for snapshot in written_snapshots
        )
        == 1
    )
