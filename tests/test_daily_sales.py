"""The daily sales stream, with stops and restarts, against batch SQL over the same rows."""
import datetime as dt

import duckdb
import pytest

from segmenta.functions.values import money_total
from segmenta.operators.profile import zscore_population
from segmenta.streaming import daily_sales
from segmenta.streaming.daily_sales import DAILY_SALES_SQL, read_daily_sales, start_daily_sales


def by_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_rows AS SELECT * FROM '{path}'")
    return sorted((day, lines, round(sales, 4)) for day, lines, sales in con.execute(DAILY_SALES_SQL).fetchall())


def stored(spark, table):
    return sorted((r.order_day, r.lines, round(r.sales, 4)) for r in read_daily_sales(spark, table).collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_restarts_neither_lose_nor_repeat_lines(spark, scratch, data_dir, tables):
    path = f"{data_dir}/{tables}/order_rows.parquet"
    rows = spark.read.parquet(path)
    source, table, checkpoint = f"{scratch}/rows", f"{scratch}/days", f"{scratch}/checkpoint"
    for part in rows.randomSplit([0.4, 0.3, 0.3], seed=3):  # versions of a line arrive in any order
        part.coalesce(1).write.mode("append").parquet(source)
        start_daily_sales(spark, source, table, checkpoint, files_per_trigger=1).awaitTermination()
    start_daily_sales(spark, source, table, checkpoint).awaitTermination()
    assert stored(spark, table) == by_sql(path)


def test_corrections_move_and_replace_amounts(spark, scratch, data_dir):
    template = spark.read.parquet(f"{data_dir}/sf0.001/order_rows.parquet")
    day, steps = dt.date(2024, 5, 1), dt.datetime(2024, 6, 1)

    def deliver(*lines):
        rows = [tuple({"row_id": i, "order_date": date, "sales": sales, "loaded_at": steps + dt.timedelta(hours=hour), "source_file": "f",
                       "discount": discount}.get(c) for c in template.columns) for i, date, sales, hour, discount in lines]
        spark.createDataFrame(rows, template.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        start_daily_sales(spark, f"{scratch}/rows", f"{scratch}/days", f"{scratch}/checkpoint").awaitTermination()
        return stored(spark, f"{scratch}/days")

    assert deliver((1, "5/1/2024", "0.1", 0, None), (2, "2024-05-01", "0.2", 0, None), (3, None, "9", 0, None)) == [(day, 2, 0.3)]
    assert deliver((2, "5/2/2024", "n/a", 1, None)) == [(day, 1, 0.1), (dt.date(2024, 5, 2), 1, 0.0)]
    assert deliver((2, "5/1/2024", "7", 0, None), (1, "5/1/2024", "4", 0, 0.5), (1, "5/1/2024", "5", 0, float("nan"))) == [
        (day, 1, 5.0), (dt.date(2024, 5, 2), 1, 0.0)]  # an older version changes nothing; of equally late ones the greatest row counts
    assert deliver((2, None, "7", 3, None)) == [(day, 1, 5.0)]


def test_state_lies_on_disk_in_parts_of_bounded_size(spark, scratch, data_dir, monkeypatch):
    path = f"{data_dir}/sf0.001/order_rows.parque[t]"
    lines, names = spark.read.parquet(path).count(), ("spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass")
    before = [spark.conf.get(name, None) for name in names]
    monkeypatch.setattr(daily_sales, "PART_LINES", lines // 6)
    query = start_daily_sales(spark, path, f"{scratch}/days", f"{scratch}/checkpoint")
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numShufflePartitions"] >= 6 and any("rocksdb" in name for name in state["customMetrics"])
    assert [spark.conf.get(name, None) for name in names] == before


def test_lines_reach_their_state_in_three_quarters_of_the_room_of_their_text(spark, scratch, data_dir):
    path = f"{data_dir}/sf0.001/order_rows.parque[t]"
    rows = spark.read.parquet(path)
    text = rows.selectExpr(f"sum(length(concat({', '.join(f'coalesce(string({c}), {chr(39) * 2})' for c in rows.columns)})))").first()[0]
    query = start_daily_sales(spark, path, f"{scratch}/days", f"{scratch}/checkpoint")
    query.awaitTermination()
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().apply(0)
    assert 0 < node.metrics().apply("shuffleBytesWritten").value() < 0.75 * text


def test_versions_hold_any_text_and_missing_values(spark, scratch, data_dir):
    template = spark.read.parquet(f"{data_dir}/sf0.001/order_rows.parquet")
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 6, 1)
    texts = [None, "", 'a "quoted", \\ name\n', "\uffff", "\U0001f600"]  # made up for the test, in ascending order
    for n, i in enumerate([1, 0, 4, 2, 3]):
        rows = [tuple({"row_id": line, "order_date": "5/1/2024", "sales": str(i), "loaded_at": at, "source_file": "f", "city": texts[i]}.get(c) for c in template.columns)
                for line in (7, 7, 8 + n)]
        spark.createDataFrame(rows, template.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        start_daily_sales(spark, f"{scratch}/rows", f"{scratch}/days", f"{scratch}/checkpoint").awaitTermination()
        seen = [1, 0, 4, 2, 3][:n + 1]
        assert stored(spark, f"{scratch}/days") == [(day, n + 2, float(max(seen) + sum(seen)))]


def test_money_of_any_size_counts(spark):
    many = spark.range(200_000).selectExpr("9.9e25D as x")
    assert many.agg(money_total("x")).first()[0] == pytest.approx(200_000 * 9.9e25)
    assert spark.sql("select * from values (1e29D), (3e-11D), (-1e29D) as t(x)").agg(money_total("x")).first()[0] == pytest.approx(3e-11)
    for low, high in ((1e-11, 3e-11), (1e29, 3e29)):
        rows = spark.createDataFrame([(low, 3), (high, 1)], "x double, w int")
        scaled = sorted(r.x_z for r in zscore_population(rows, ["x"], weight="w").collect())
        assert scaled == pytest.approx([-(1 / 3) ** 0.5, 3 ** 0.5])
