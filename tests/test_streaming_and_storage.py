"""Stream restarts lose and repeat nothing; stored files read back exactly."""

import datetime as dt
from decimal import Decimal as D

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from shop import frames
from shoplens import jobs
from shoplens.plans import imports, sales, storage
from shoplens.schema import CUSTOMERS, LINE_IMPORTS, SCHEMAS
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.tables import lasting_folder, read_table
from shoplens.streaming import landing


@pytest.fixture(scope="module")
def landing_dir(data_root, tmp_path_factory):
    """The landed line rows of the sf0.01 tables split into one file per arrival day, in order."""
    folder = tmp_path_factory.mktemp("landing")
    table = pq.read_table(data_root / "sf0.01" / "line_imports.parquet")
    days = pc.strftime(table["received_at"], format="%Y-%m-%d")
    for i, day in enumerate(sorted(set(days.to_pylist()))):
        pq.write_table(table.filter(pc.equal(days, day)), folder / f"lines_{i:03d}_{day}.parquet")
    return folder


def _run(spark, stream, stop_after=None):
    landing.run_landing_stream(spark, stream, stop_after_batches=stop_after)


def test_restart_gives_the_batch_result(spark, landing_dir, data_root, tmp_path):
    stream = landing.LandingStream(source=str(landing_dir), output=str(tmp_path / "out"),
                                   max_files_per_trigger=7)
    _run(spark, stream, stop_after=2)
    partial = landing.current_lines(spark, stream).count()
    _run(spark, stream)
    _run(spark, stream)  # nothing new: a third start changes nothing
    final = landing.current_lines(spark, stream)
    con = duck(data_root / "sf0.01")
    assert 0 < partial < final.count()
    assert_same(final, con, landing.STREAM_LINE_INGEST_SQL)
    assert_same(landing.line_versions(spark, stream), con, landing.STREAM_DEDUPE_LINE_IMPORTS_SQL)
    assert_same(landing.stream_monthly_revenue(spark, stream), con, landing.STREAM_MONTHLY_REVENUE_SQL)
    bad = landing.quarantined(spark, stream)
    valid, quarantine = imports.import_line_files(read_table(spark, str(data_root / "sf0.01"), "line_imports"))
    assert bad.select("file_name", "row_no").distinct().count() == quarantine.count()


def test_copies_do_not_depend_on_batches(spark, tmp_path):
    arrived = dt.datetime(2025, 7, 2, 6)
    rows = [("site01/a.csv", i, arrived, "1", "2", "3", "4", "1", "9.99", "2025-07-01") for i in (1, 2)]
    for name, part in (("1", rows), ("2", rows[:1])):  # row 1 lands in two files
        spark.createDataFrame(part, LINE_IMPORTS).coalesce(1).write.parquet(str(tmp_path / "in" / name))
    for files in (1, 10):
        stream = landing.LandingStream(source=str(tmp_path / "in" / "*"), output=str(tmp_path / f"out{files}"),
                                       max_files_per_trigger=files)
        _run(spark, stream)
        assert [r.copies for r in landing.line_versions(spark, stream).collect()] == [2]


ODD_CUSTOMERS = [
    # made-up customers with text that is hard to round-trip through CSV
    (1, "Zoë", "O'Brien, Jr.", "zoe@example.com", "Côte d'Ivoire", dt.date(2024, 2, 29)),
    (2, '"Quoted"', "Line\nBreak", "q@example.com", "  padded  ", dt.date(2023, 1, 1)),
    (3, "李", "小龙", "li@example.com", None, dt.date(2023, 1, 2)),
    (4, "", "Empty", "e@example.com", "", dt.date(2023, 1, 3)),
    (4, "", "Empty", "e@example.com", "", dt.date(2023, 1, 3)),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS)
    write_csv(df.distinct(), str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), CUSTOMERS)
    assert sorted(back.collect(), key=lambda r: r.customer_id) == sorted(df.distinct().collect(), key=lambda r: r.customer_id)
    header = next(p for p in (tmp_path / "c").iterdir() if p.suffix == ".csv").read_text().splitlines()[0]
    assert header == ",".join(f.name for f in CUSTOMERS.fields)


def test_export_tables_csv(spark, tmp_path):
    c, p, l = frames(spark)
    out = storage.export_tables_csv({"customers": c.unionByName(c), "products": p, "order_lines": l}, str(tmp_path / "x"))
    assert {r.table_name: r.rows_written for r in out.collect()} == {"customers": 6, "products": 4, "order_lines": 12}
    back = read_csv(spark, str(tmp_path / "x" / "order_lines"), SCHEMAS["order_lines"])
    assert sorted(back.collect()) == sorted(l.collect())


def test_lines_by_month(spark, tmp_path):
    _, _, lines = frames(spark)
    path = str(tmp_path / "by_month")
    counts = {r.order_month: r.rows for r in storage.write_lines_by_month(lines, path).collect()}
    assert counts == {"2023-11": 1, "2023-12": 2, "2024-01": 4, "2024-02": 1, "2024-03": 2, "2024-05": 1, "2024-06": 1}
    back = storage.read_lines_by_month(spark, path)
    assert back.where(F.date_format("order_date", "yyyy-MM") != F.col("order_month")).count() == 0
    assert sorted(back.select(*lines.columns).collect()) == sorted(lines.collect())
    jan = back.where(F.col("order_month") == "2024-01")
    assert "PartitionFilters: [isnotnull(order_month" in jan._jdf.queryExecution().executedPlan().toString()
    assert jan.count() == 4
    # a second write replaces the contents; the first version's files stay untouched
    storage.write_lines_by_month(lines.where(F.col("order_item_id") <= 3), path)
    assert storage.read_lines_by_month(spark, path).count() == 3
    assert spark.read.parquet(path).count() == 15


def test_monthly_report_reads_partitions(spark, tmp_path):
    _, _, lines = frames(spark)
    path = str(tmp_path / "m")
    storage.write_lines_by_month(lines, path)
    stored = storage.read_lines_by_month(spark, path).where(F.col("order_month") >= "2024-01").drop("order_month")
    got = [tuple(r) for r in sales.monthly_revenue(stored).collect()]
    assert got[0] == ("2024-01", 3, D("162.99"))


def test_late_lines_by_hand(spark, tmp_path):
    # made-up landed rows: a line 30 days late, one 29 days late, a landing row
    # sent twice, a restated line on a later day and a row that does not parse
    def row(file, no, at, item, qty, price, order_date):
        return (file, no, dt.datetime.fromisoformat(at), str(item), "7", "3", "11", qty, price, order_date)

    rows = [
        row("a.csv", 1, "2025-08-01 09:00:00", 1, "2", "10.00", "2025-07-02"),  # 30 days: late
        row("a.csv", 2, "2025-08-01 09:00:00", 2, "1", "5.50", "2025-07-03"),   # 29 days: on time
        row("a.csv", 2, "2025-08-01 09:00:00", 2, "1", "5.50", "2025-07-03"),   # the same row again
        row("b.csv", 1, "2025-08-02 10:00:00", 1, "3", "10.00", "2025-07-02"),  # restated, 31 days
        row("b.csv", 2, "2025-08-02 10:00:00", 3, "x", "1.00", "2025-08-02"),   # bad quantity
    ]
    src = tmp_path / "landing"
    src.mkdir()
    spark.createDataFrame(rows, LINE_IMPORTS).coalesce(1).write.parquet(str(src / "rows"))
    stream = landing.LandingStream(source=str(src / "rows"), output=str(tmp_path / "out"))
    _run(spark, stream)
    got = {r.arrival_date: (r.landed_lines, r.late_lines, r.late_revenue, r.max_days_late)
           for r in landing.stream_late_lines(spark, stream).collect()}
    assert got == {
        dt.date(2025, 8, 1): (2, 1, D("20.00"), 30),
        dt.date(2025, 8, 2): (1, 1, D("30.00"), 31),
    }


def test_stream_job_reads_one_file_and_many(spark, data_root, tmp_path):
    whole = data_root / "sf0.001"
    parts = tmp_path / "tables"
    spark.read.parquet(str(whole / "line_imports.parquet")).repartition(5).write.parquet(
        str(parts / "line_imports.parquet"))
    one = jobs.stream_line_ingest_job(spark, str(whole)).collect()
    many = jobs.stream_line_ingest_job(spark, str(parts)).collect()
    assert one and sorted(map(str, one)) == sorted(map(str, many))


def test_failed_reload_job_keeps_the_stored_rows(spark, data_root, tmp_path):
    dirty = data_root / "sf0.001"
    clean = tmp_path / "clean"
    for name in ("customers", "products", "order_lines"):
        rows = read_table(spark, str(dirty), name)
        rows.limit(0).write.parquet(str(clean / f"{name}.parquet"))
    product = {f.name: None for f in SCHEMAS["products"].fields} | {
        "product_id": 1, "product_name": "Mug", "category": "Home", "unit_price": D("4.50")}
    spark.createDataFrame([tuple(product.values())], SCHEMAS["products"]).write.mode("append").parquet(
        str(clean / "products.parquet"))
    assert all(r.written for r in jobs.reload_shop_tables_job(spark, str(clean)).collect())
    assert not any(r.written for r in jobs.reload_shop_tables_job(spark, str(dirty)).collect())
    assert spark.table(f"{jobs.SHOP_NAMESPACE}.products").count() == 1


def test_replaced_files_start_new_state(spark, data_root, tmp_path):
    """Added part files resume the stored state; a file replaced under its name begins anew."""
    landed = spark.read.schema(LINE_IMPORTS).parquet(str(data_root / "sf0.001/line_imports.parquet"))
    stored = tmp_path / "tables/line_imports.parquet"

    def put(rows, run, name):
        rows.coalesce(1).write.parquet(str(tmp_path / run))
        stored.mkdir(parents=True, exist_ok=True)
        next((tmp_path / run).glob("*.parquet")).rename(stored / name)

    def folder():
        return lasting_folder(spark, "landed_lines", str(tmp_path / "tables"), growing=["line_imports"])

    put(landed.where("row_no < 5"), "run1", "a.parquet")
    first = folder()
    few = jobs.stream_line_ingest_job(spark, str(tmp_path / "tables")).count()
    put(landed.where("row_no between 5 and 9"), "run2", "b.parquet")
    assert folder() == first
    more = jobs.stream_line_ingest_job(spark, str(tmp_path / "tables")).count()
    put(landed, "run3", "a.parquet")
    assert folder() != first
    every = jobs.stream_line_ingest_job(spark, str(tmp_path / "tables")).collect()
    whole = jobs.stream_line_ingest_job(spark, str(data_root / "sf0.001")).collect()
    assert few < more < len(every) and sorted(map(str, every)) == sorted(map(str, whole))


def test_state_over_a_fixed_table_ends_with_any_change(spark, tmp_path):
    def folder():
        return lasting_folder(spark, "summary", str(tmp_path), fixed=["order_lines"])

    spark.range(3).write.parquet(str(tmp_path / "order_lines.parquet"))
    first = folder()
    assert folder() == first
    spark.range(1).write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    assert folder() != first
