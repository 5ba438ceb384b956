"""Frequent itemsets and association rules for pages viewed in the same session."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lag,
    last,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from tallymill.checkpoints import Snapshot, snapshot
from tallymill.functions.web import viewed_page
from tallymill.operators.sessions import (
    SESSION_GAP_S,
    activity_spans,
    number_sessions,
    time_slot,
)
from tallymill.operators.skew import fits_one_task, salted_lookup

_SLOT_KEY = ["host", "slot"]
_ITEMSET_SCHEMA = "pages array<string>, n_sessions bigint, share double"


def frequent_page_sets(
    log: DataFrame,
    min_sessions: int = 10,
    support_denominator: int = 1000,
    gap_s: int = SESSION_GAP_S,
) -> DataFrame:
    """Return ``(pages, n_sessions, share)`` for every page set, of any size, that meets the minimum support.

    A set must occur in at least ``min_sessions`` sessions and ``1 / support_denominator`` of the sessions with a page
    view. Infrequent pages are dropped before baskets are collected, so even a crawler's basket is bounded by the
    number of frequent pages.
    """
    views, n_sessions = _session_pages(log, gap_s)
    min_count = max(min_sessions, -(-n_sessions // support_denominator), 1)
    frequent_pages = (
        views.rows.groupBy("page")
        .count()
        .where(col("count") >= min_count)
        .select("page")
    )
    # Regardless of log size, there are at most support_denominator * (average pages per session) frequent pages.
    if fits_one_task(log, views.count / min_count):
        frequent_views = views.rows.join(broadcast(frequent_pages), "page", "left_semi")
    else:
        frequent_views = salted_lookup(views, frequent_pages, ["page"], "left_semi")
    # FP-trees need far more memory than their baskets, so fix the partition count to prevent size-based coalescing.
    n_tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_session = frequent_views.repartition(n_tasks, "session").groupBy("session")
    baskets = views.replace_with(
        by_session.agg(collect_list("page").alias("items")).select("items")
    )
    if not baskets.count:
        return log.sparkSession.createDataFrame([], _ITEMSET_SCHEMA)

    # FPGrowth rounds minSupport * basket count up, so subtract 0.5 to guard against floating-point error.
    mined = (
        FPGrowth(minSupport=(min_count - 0.5) / baskets.count, numPartitions=n_tasks)
        .fit(baskets.rows)
        .freqItemsets
    )
    itemsets = mined.select(sort_array("items"), "freq", col("freq") / n_sessions)
    return baskets.replace_with(itemsets.toDF("pages", "n_sessions", "share")).rows


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Return ``(given_pages, page, n_sessions, confidence, lift)`` for rules of the form ``given_pages -> page``.

    ``confidence`` is the fraction of sessions viewing ``given_pages`` that also view ``page``. ``lift`` is the
    confidence divided by the support of ``page``.
    """
    candidates = itemsets.where(size("pages") > 1).select(
        "pages", "n_sessions", explode("pages").alias("page")
    )
    antecedents = itemsets.select(
        col("pages").alias("given"), col("n_sessions").alias("n_given")
    )
    confidence = col("n_sessions") / col("n_given")
    rules = candidates.withColumn("given", array_remove("pages", col("page"))).join(
        antecedents, "given"
    )
    page_support = itemsets.where(size("pages") == 1).select(
        col("pages")[0].alias("page"), "share"
    )
    return salted_lookup(
        snapshot(rules.where(confidence >= min_confidence)), page_support, ["page"]
    ).select(
        array_join("given", " ").alias("given_pages"),
        "page",
        "n_sessions",
        confidence.alias("confidence"),
        (confidence / col("share")).alias("lift"),
    )


def _session_pages(log: DataFrame, gap_s: int) -> tuple[Snapshot, int]:
    """Return the distinct ``(session, page)`` pairs and the number of sessions they cover."""
    slot = time_slot("session_start", gap_s).alias("slot")
    spans = activity_spans(
        log.withColumn("page", viewed_page("url")), ["host", "page"], gap_s=gap_s
    )
    page_spans = snapshot(spans.select("*", slot))
    slots = _sessionize_view_slots(page_spans.rows, gap_s)
    # The largest slot's size is already known, so skip hot key detection unless there is skew.
    if fits_one_task(log, slots.metrics["most_pages"] or 0):
        sessionized = page_spans.rows.join(slots.rows, _SLOT_KEY)
    else:
        sessionized = salted_lookup(page_spans, slots.rows, _SLOT_KEY)
    views = page_spans.replace_with(
        sessionized.where(col("page").isNotNull()).select("session", "page").distinct()
    )
    slots.discard()
    return views, slots.metrics["n_sessions"]


def _sessionize_view_slots(page_spans: DataFrame, gap_s: int) -> Snapshot:
    """Return ``(host, slot, n_pages, new_id, session)`` for the time slots with a page view.

    Sessionization uses one span per host and slot. Slots without a view still keep a session open. A session's id is
    the ``new_id`` of its first slot with a view.
    """
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    spans = (
        page_spans.where(col("host").isNotNull())
        .groupBy(_SLOT_KEY)
        .agg(*bounds, count("page").alias("n_pages"))
    )
    view_slots = number_sessions(spans, ["host"], gap_s).where("n_pages > 0")
    host_window = Window.partitionBy("host").orderBy("session_start")
    is_new_session = col("session_no") > lag("session_no", default=0).over(host_window)
    with_ids = view_slots.withColumn(
        "new_id", when(is_new_session, monotonically_increasing_id())
    )
    session = last("new_id", ignorenulls=True).over(host_window).alias("session")
    slots = with_ids.select(*_SLOT_KEY, "n_pages", "new_id", session)
    return snapshot(slots, n_sessions=count("new_id"), most_pages=F.max("n_pages"))
