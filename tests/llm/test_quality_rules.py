import random

from pyspark.sql.functions import col

from tallymill.llm import quality_rules
from tallymill.llm.quality_rules import clean_documents, evaluate_quality_rules
from tallymill.llm.text_statistics import text_statistics
from tests.builders import collect_column
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.builders import make_documents_df, generate_text, with_clashing_columns

# Synthetic lines mapped to the rules they violate.
LINES = {
    "A plain sentence, and a price of $5 & more.": [],
    "Really?! That is a surprise to everyone who was there.": [],
    "It ends here. 12.44.178.86": [],
    "这是一个句子。": [],
    "no sentence ends in this line": ["lacks_punctuation"],
    "BUY!! NOW!! CHEAP!!": ["abuses_punctuation"],
    "win$$$ big### today%%%.": ["abuses_punctuation"],
    "News | Sport | Weather.": ["is_navigation"],
    "Home » Shop » Shoes": ["lacks_punctuation", "is_navigation"],
    "Read more...": ["is_navigation"],
    "© 2020 Example Ltd. All rights reserved.": ["is_boilerplate"],
    f"The court read the privacy policy. {generate_text(0, 40)}": [],
}


def test_each_line_violates_exactly_the_expected_rules():
    rule_cols = [
        rule(col("text")).alias(rule.__name__) for rule in quality_rules.LINE_RULES
    ]
    rows = make_documents_df(LINES).select("text", *rule_cols).collect()
    assert {
        row.text: [name for name, value in row.asDict().items() if value is True]
        for row in rows
    } == LINES


def test_text_statistics_match_hand_computed_counts():
    texts = ["a b c x a b c\n<é> a b", "c a b", "Z z z z z 1, 2!"]
    counts_df = (
        make_documents_df(texts)
        .select("doc_id", text_statistics("text").alias("counts"))
        .orderBy("doc_id")
    )
    assert collect_column(counts_df, "counts") == [
        (10, 5, 6, 12, 2, 0, 0, 0, 0),
        (3, 3, 0, 3, 0, 0, 0, 0, 0),
        (7, 4, 4, 9, 0, 1, 2, 1, 1),
    ]


def test_cleaned_document_is_kept_unless_too_much_text_is_removed():
    body = f"{generate_text(1, 40)}\n\n{generate_text(2, 40)}"
    menu = " | ".join(generate_text(3, 80).split())
    evaluated_df = evaluate_quality_rules(
        make_documents_df([body, f"Home | News\n{body}\nSign in", f"{menu}\n{body}"])
    ).orderBy("doc_id")
    actual = evaluated_df.select(
        "kept", "base_failed", "n_removed_lines", "clean_text"
    ).collect()
    assert actual == [
        (True, False, 0, body),
        (True, False, 2, body),
        (False, False, 1, body),
    ]


def test_rule_results_match_line_by_line_reference():
    rng = random.Random(0)
    line_pool = [*LINES, "", *[generate_text(seed, 9) for seed in range(8)]]
    documents = [rng.choices(line_pool, k=rng.randrange(1, 20)) for _ in range(300)]

    def compute_expected(lines):
        text = "\n".join(lines)
        clean_text = "\n".join(line for line in lines if not LINES.get(line))
        words = plain.split_words(text)
        base_failed = len(words) < 50 or 2 * plain.count_repeated_words(words) > len(
            words
        )
        return (
            base_failed,
            not base_failed and 10 * len(clean_text.encode()) >= 6 * len(text.encode()),
            clean_text,
        )

    evaluated_df = evaluate_quality_rules(
        make_documents_df(map("\n".join, documents))
    ).orderBy("doc_id")
    actual = evaluated_df.select("base_failed", "kept", "clean_text").collect()
    assert (
        actual == list(map(compute_expected, documents))
        and len({row[:2] for row in actual}) == 3
    )


def test_base_rules_use_strict_inequalities():
    def make_text_with_repeats(n_repeated, n_unrepeated):
        return " ".join(
            [
                generate_text("twice", n_repeated // 2),
                generate_text("once", n_unrepeated),
                generate_text("twice", n_repeated // 2),
            ]
        )

    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        make_text_with_repeats(50, 50),
        make_text_with_repeats(50, 49),
    ]
    assert collect_column(
        evaluate_quality_rules(make_documents_df(texts)).orderBy("doc_id"), "kept"
    ) == [False, True, True, False]


def test_cleaning_preserves_extra_columns_and_duplicate_rows():
    text = generate_text(0, 60)
    df = with_clashing_columns(
        make_documents_df([text, text, f"{text}\nMenu", None, ""], [1, 1, None, 2, 3])
    )
    cleaned_df = clean_documents(df)
    assert cleaned_df.dtypes == df.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, text), (1, text), (None, text)]
    )


def test_cleaning_is_one_pass_without_a_shuffle():
    plan = (
        clean_documents(make_documents_df(["a"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("lorem ipsum"),
    ) == (0, 1, 1)
