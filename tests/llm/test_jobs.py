"""End-to-end tests that run the jobs through the CLI, passing their outputs to downstream jobs."""

from pyspark.sql.functions import col, lit

from tallymill import cli
from tallymill.llm.jobs import JOBS
from tallymill.llm.tables import SCHEMAS
from tests.builders import collect_column, make_df
from tests.llm.builders import make_documents_df, make_chat_events_df, generate_text


def test_jobs_build_training_mix_from_crawl(spark, tmp_path):
    def write_table(name, df):
        df.write.parquet(str(tmp_path / name))

    def run_job(job, *table_names):
        cli.main([job, *[str(tmp_path / name) for name in table_names]], JOBS)

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    texts = [
        generate_text("kept", 200),
        generate_text("kept", 200),
        generate_text("short", 5),
        f"{generate_text('leak', 60)} {generate_text('item', 20)}",
    ]
    pages = [
        (n, f"http://site.example/{n}", f"<nav>Home</nav><p>{text}")
        for n, text in enumerate(texts)
    ]
    write_table("pages", make_df(pages, SCHEMAS["pages"]))
    write_table(
        "benchmark", make_df([(1, generate_text("item", 20))], SCHEMAS["benchmark"])
    )
    write_table("labels", make_df([(0, 1, 0), (2, 0, 1)], SCHEMAS["labels"]))
    write_table("weights", make_df([("web", 1)], "source string, weight int"))

    run_job("write_archives", "pages", "archives")
    run_job("read_archives", "archives", "records")
    html_col = col("payload").cast("string").alias("html")
    source_col = lit("web").alias("source")
    write_table(
        "crawl",
        read_table("records").select(
            col("page_id").alias("doc_id"), "url", html_col, source_col
        ),
    )
    run_job("extract_text", "crawl", "texts")
    run_job("score_quality", "texts", "labels", "quality")
    run_job("score_toxicity", "texts", "labels", "toxicity")
    run_job("clean", "texts", "clean")
    run_job("drop_near_duplicates", "clean", "distinct")
    run_job("remove_repeats", "distinct", "unrepeated")
    run_job("decontaminate", "unrepeated", "benchmark", "safe")
    run_job("mix", "safe", "weights", "mix")
    assert read_table("quality").count() == read_table("toxicity").count() == 4
    assert read_table("mix").select("doc_id", "text").collect() == [(0, texts[0])]


def test_format_chats_job_converts_chat_log_to_training_text(spark, tmp_path):
    # Synthetic conversation.
    make_chat_events_df([("user", "hi")]).write.parquet(str(tmp_path / "events"))
    cli.main(["format_chats", str(tmp_path / "events"), str(tmp_path / "chats")], JOBS)
    assert collect_column(spark.read.parquet(str(tmp_path / "chats")), "formatted") == [
        "<turn>user\nhi</turn>\n"
    ]


def test_search_similarity_and_repair_run_as_jobs(spark, tmp_path):
    def run_job(job, *table_names):
        cli.main([job, *[str(tmp_path / name) for name in table_names]], JOBS)

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    make_documents_df(
        [generate_text(1, 80), f"{generate_text(1, 80)} more", generate_text(2, 80)]
    ).write.parquet(str(tmp_path / "documents"))
    make_df([(7, generate_text(2, 5))], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "queries")
    )
    # Synthetic conversation.
    make_df([(1, 4, "user", "Hi?")], SCHEMAS["conversations"]).write.parquet(
        str(tmp_path / "chats")
    )

    run_job("search_documents", "documents", "queries", "hits")
    run_job("group_similar", "documents", "groups")
    run_job("list_similar", "documents", "similar")
    run_job("repair_chats", "chats", "repaired")
    assert collect_column(read_table("hits"), "doc_id") == [2]
    assert sorted(collect_column(read_table("groups"), "component_id")) == [0, 0, 2]
    assert read_table("similar/links").collect() == [(0, 1, 76, 76 / 77)]
    assert sorted(read_table("repaired/conversations").collect()) == [
        (1, 0, "user", "Hi?"),
        (1, 1, "assistant", ""),
    ]
