import pyarrow.parquet as pq
from pyspark.sql.functions import size, spark_partition_id

from tallymill.jobs.corpus import corpus_index
from tallymill.operators import word_index
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING
from tallymill.operators.word_index import index_words, merge_postings
from tallymill.sources.tables import SCHEMAS
from tests.builders import make_df, write_text
from tests.comparison import assert_same_rows


def test_merge_postings_regroups_only_multi_block_files(written_snapshots):
    lines = [
        (1, "long", "a b a"),
        (2, "long", "a"),
        *[(line_id, f"short{line_id}", "a c a") for line_id in range(3, 23)],
    ]
    index_df = index_words(make_df(lines, SCHEMAS["corpus_lines"]), block_bits=2)
    written_snapshots.clear()
    expected = [("a", "long", 3, 21, [1, 3, 4]), ("b", "long", 1, 1, [2])]
    for _, file_name, _ in lines[2:]:
        expected += [("a", file_name, 2, 21, [1, 3]), ("c", file_name, 1, 20, [2])]
    assert sorted(merge_postings(index_df, block_bits=2).collect()) == sorted(expected)
    assert max(snapshot.count for snapshot in written_snapshots) <= 3


def test_words_per_partition_are_bounded_for_single_long_line(monkeypatch):
    monkeypatch.setattr(word_index, "_WORDS_PER_TASK", 200, raising=False)
    index_df = index_words(
        make_df([(1, "book", "a b c d " * 2000)], SCHEMAS["corpus_lines"]), block_bits=4
    )
    posting_sizes_df = index_df.select(
        spark_partition_id().alias("task"), size("positions").alias("n")
    )
    words_per_partition = [
        n_words for _, n_words in posting_sizes_df.groupBy("task").sum("n").collect()
    ]
    assert sum(words_per_partition) == 8000 and max(words_per_partition) <= 600


def test_lines_are_sorted_without_materializing_token_arrays(written_snapshots):
    index_words(make_df([(1, "book", "To be, or not")], SCHEMAS["corpus_lines"]))
    assert not any(
        dtype.startswith("array")
        for snapshot in written_snapshots
        for _, dtype in snapshot.rows.dtypes
    )


def test_range_partition_count_scales_with_index_size(spark, configure, tmp_path):
    configure(HOT_KEY_ROWS_SETTING, 50)
    words = [f"w{i:04d}" for i in range(1000)]
    corpus_index(
        spark, write_text(tmp_path / "book", reversed(words)), str(tmp_path / "out")
    )
    partitions = [
        pq.read_table(path)["word"].to_pylist()
        for path in sorted(tmp_path.glob("out/word_index/part-*"))
    ]
    assert sum(partitions, []) == words and max(map(len, partitions)) <= 100


def test_word_positions_handle_null_empty_and_duplicate_lines():
    lines_without_words = [
        (1, "x", None),
        (2, "x", ""),
        (4, "x", " ?! "),
        (9, "blank", ""),
    ]
    lines = [
        *lines_without_words,
        (None, "x", "c"),
        (3, "x", "a  b,a b a b a"),
        (5, "x", "É"),
        (5, "x", "É"),
        (6, None, "a"),
    ]
    expected = [
        ("c", [1]),
        ("a", [2]),
        ("b", [3]),
        ("a", [4, 6]),
        ("b", [5, 7]),
        ("a", [8]),
        ("é", [9, 10]),
    ]
    index_df = index_words(make_df(lines, SCHEMAS["corpus_lines"]), block_bits=2)
    assert_same_rows(index_df, [(word, "x", positions) for word, positions in expected])
