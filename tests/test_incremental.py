"""Tests that stored tables apply each batch exactly once, despite replays and interruptions."""

import pytest

from tests.comparison import to_row_counter
from tests.tables import line, make_feed_message, table
from tillroll.cleaning.lines import clean
from tillroll.cleaning.reconciliation import Reconciliation
from tillroll.customers.rfm import segment_customers
from tillroll.plans import feed as feeds
from tillroll.plans.cleaned_table import CleanedTable
from tillroll.plans.customer_table import CustomerTable
from tillroll.sources import clustered, files
from tillroll.sources.batches import BatchLog, latest_per_key
from tillroll.sources.tables import built_in_rules, read_ledger
from tillroll.streaming.feed_jobs import DescriptionWinners, LiveReportingLines


def interrupt_before_commit(monkeypatch, action):
    def raise_interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", raise_interrupt)
        action()


def test_readers_see_committed_batches_only(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path))
    log.commit(0, numbers=spark.range(2))
    interrupt_before_commit(monkeypatch, lambda: log.commit(1, numbers=spark.range(50)))
    assert log.read("numbers").count() == 2

    log.commit(1, numbers=spark.range(1))
    assert sorted(BatchLog(spark, str(tmp_path)).read("numbers").collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    with pytest.raises(ValueError, match="committed already"):
        log.commit(1, numbers=spark.range(1))


def test_batch_ids_are_ordered_numerically(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_id in (-1, 999, 10_000):
        log.commit(batch_id, numbers=spark.range(1))
        assert log.last_batch() == batch_id
    assert sorted(row.batch for row in log.read("numbers").collect()) == [
        -1,
        999,
        10_000,
    ]


def test_snapshot_supersedes_earlier_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), batches_per_snapshot=2)
    for batch_id in range(3):
        assert not log.snapshot_due()
        log.commit(
            batch_id,
            values=spark.range(3 - batch_id).selectExpr("id", f"{batch_id} AS value"),
        )
    assert log.snapshot_due()
    log.snapshot(values=latest_per_key(log.read("values"), ["id"]))

    assert log.batch_count() == 1
    assert sorted(log.read("values").drop("batch").collect()) == [
        (0, 2),
        (1, 1),
        (2, 0),
    ]
    assert log.read("values", up_to=1).count() == 5


def test_customer_table_matches_full_recompute(spark, tmp_path, monkeypatch):
    ledger = [
        line(customer=1, at="2024-01-10"),
        line(customer=2, at="2024-01-20"),
        line(customer=3, at="2024-01-20"),
    ]
    late_sale = make_feed_message(1, customer=1, at="2024-01-10 18:00")
    refund = make_feed_message(2, customer=3, invoice="C1")
    identical_sales = [
        make_feed_message(3, customer=4, at="2024-05-01"),
        make_feed_message(4, customer=4, at="2024-05-01"),
    ]
    first_batch, second_batch = (
        table(spark, "invoice_feed", rows)
        for rows in ([late_sale, late_sale, refund], [late_sale, *identical_sales])
    )

    customers = CustomerTable(spark, str(tmp_path))
    customers.create(table(spark, "invoice_lines", ledger))
    customers.merge(first_batch)
    customers.compact()
    interrupt_before_commit(monkeypatch, lambda: customers.merge(second_batch))
    customers = CustomerTable(spark, str(tmp_path))
    customers.create(table(spark, "invoice_lines", []))
    customers.merge(second_batch)
    customers.merge(second_batch)

    all_lines_df = table(
        spark,
        "invoice_lines",
        ledger + [message[2:] for message in (late_sale, refund, *identical_sales)],
    )
    assert to_row_counter(customers.read()) == to_row_counter(
        segment_customers(all_lines_df)
    )
    assert sorted(
        customers.changes_since(0)
        .select("customer_id", "previous_segment", "change_kind")
        .collect()
    ) == [
        (1, "Recent Customers", "updated"),
        (2, "Recent Customers", "carried"),
        (3, "Recent Customers", "carried"),
        (4, None, "inserted"),
    ]


def test_cleaned_table_restates_only_affected_lines(spark, tmp_path, monkeypatch):
    ledger = [
        line("1", "10", "CUP", 5),
        line("2", "10", "MUG", 3),
        line("3", "20", "wet"),
        line("4", "30", "TIN"),
    ]
    messages = [
        make_feed_message(1, invoice="5", text="MUG", quantity=4),
        make_feed_message(2, invoice="6", text="wet"),
    ]
    feed_df = table(spark, "invoice_feed", messages)
    cleaned = CleanedTable(spark, str(tmp_path), built_in_rules(spark))

    def collect_results():
        return sorted(
            cleaned.read()
            .select("invoice", "description", "issue_category", "restated")
            .collect()
        )

    cleaned.create(table(spark, "invoice_lines", ledger))
    interrupt_before_commit(monkeypatch, lambda: cleaned.merge(feed_df))
    cleaned.merge(feed_df)
    cleaned.merge(feed_df)
    assert collect_results() == [
        ("1", "MUG", None, True),
        ("2", "MUG", None, True),
        ("3", "wet", "Damaged", True),
        ("4", "TIN", None, False),
        ("5", "MUG", None, False),
        ("6", "MUG", "Damaged", False),
    ]
    assert cleaned.log.read("lines").filter("stock_code = '30'").count() == 1

    cleaned.merge(
        table(
            spark,
            "invoice_feed",
            [*messages, make_feed_message(3, invoice="7", text="CUP", quantity=9)],
        )
    )
    before_compaction = collect_results()
    cleaned.compact()
    assert collect_results() == before_compaction
    assert [invoice for invoice, *_, restated in before_compaction if restated] == [
        "3",
        "5",
        "6",
    ]


def test_description_remains_note_while_any_stock_code_flags_it(spark, tmp_path):
    """A placeholder is a note only for a stock code whose top description is excluded, which new sales can change."""
    lines = [line(code=code, text="check") for code in "ABD"] + [
        line("1", code, "found", 5) for code in "AB"
    ]
    rules = table(spark, "description_rules", [(1, "exclude", None, "found")])
    cleaned = CleanedTable(spark, str(tmp_path), rules)
    cleaned.create(table(spark, "invoice_lines", lines))
    for message_id, (code, is_note) in enumerate([("A", True), ("B", False)]):
        cleaned.merge(
            table(
                spark,
                "invoice_feed",
                [make_feed_message(message_id, code=code, quantity=9)],
            )
        )
        lines.append(line(code=code, quantity=9))
        all_lines_df = table(spark, "invoice_lines", lines)
        recomputed_df = clean(all_lines_df, Reconciliation.of(all_lines_df, rules))
        assert (
            recomputed_df.filter("stock_code = 'D'").first().issue_with_item == is_note
        )
        assert to_row_counter(
            cleaned.read().select(recomputed_df.columns)
        ) == to_row_counter(recomputed_df)


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the plan's Parquet scans, after statistics-based data skipping."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df = df.select("*")
    df.collect()
    df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def merging_customers(spark, root, lines):
    customers = CustomerTable(spark, root)
    customers.create(lines)
    return customers.merge


def merging_lines(spark, root, lines):
    cleaned = CleanedTable(spark, root, built_in_rules(spark))
    cleaned.create(lines)
    return cleaned.merge


def storing_winners(spark, root, lines):
    job = DescriptionWinners(spark, root, built_in_rules(spark))
    job.seed(lines)
    return lambda batch_df: job.store(job.transform(batch_df), 0)


def storing_reporting_lines(spark, root, lines):
    spark.conf.set("spark.tillroll.broadcastBytes", "5000")
    job = LiveReportingLines(spark, root, lines, built_in_rules(spark))
    return lambda batch_df: job.store(job.transform(batch_df), 0)


@pytest.mark.parametrize(
    "prepare",
    [merging_customers, merging_lines, storing_winners, storing_reporting_lines],
)
def test_small_batch_scans_small_fraction_of_stored_tables(
    spark, sample_data, tmp_path, monkeypatch, prepare
):
    session = spark.newSession()
    scan_ratios = []
    original_fetch = clustered.fetch
    monkeypatch.setitem(clustered.WRITE_OPTIONS, "parquet.block.row.count.limit", "10")

    def spy_fetch(stored, batch, key):
        fetched_df = original_fetch(stored, batch, key)
        scan_ratios.append(count_scanned_rows(fetched_df) / max(stored.count(), 1))
        return fetched_df

    lines = read_ledger(session, sample_data).filter(
        "hash(invoice, stock_code) % 8 = 0"
    )
    process_batch = prepare(session, str(tmp_path), lines)
    existing_line = lines.dropna().first()
    monkeypatch.setattr(clustered, "fetch", spy_fetch)
    large_sale = make_feed_message(
        1,
        code=existing_line.stock_code,
        quantity=10**6,
        customer=existing_line.customer_id,
    )
    process_batch(table(session, "invoice_feed", [large_sale]))
    assert 0 < max(scan_ratios) < 0.25


def test_deduplication_scans_only_message_ids_in_batch_range(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    scanned_counts = []
    original_stage_with = feeds.stage_with
    log = BatchLog(session, str(tmp_path))
    log.commit(
        0, messages=feeds.message_ids(session.range(0, 1_000, 1, 10).toDF("message_id"))
    )

    def spy_stage_with(df, **aggregates):
        scanned_counts.append(count_scanned_rows(df))
        return original_stage_with(df, **aggregates)

    monkeypatch.setattr(feeds, "stage_with", spy_stage_with)
    new_messages_df = feeds.filter_new_messages(
        table(
            session, "invoice_feed", [make_feed_message(999), make_feed_message(1_000)]
        ),
        log,
    )
    assert [row.message_id for row in new_messages_df.collect()] == [
        1_000
    ] and scanned_counts == [100]
