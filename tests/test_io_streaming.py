"""Sources, sinks and streaming jobs: exact round trips and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from martworks import schemas
from martworks.plans import bank, rates
from martworks.sources.csv import read_csv, write_csv
from martworks.streaming import ingest, marts
from martworks.streaming.common import read_changes, write_changes
from tests.conftest import data_dir


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up client rows with line breaks, quotes, spaces, empty text, nulls and non-ASCII letters
    rows = [(1, 'Dr. "Ada" Stone', "", None, "1 Main St\nSpringfield, QC 00001"),
            (2, "  padded  ", None, "(212)555-0147", "one line"),
            (3, "Ünï Çödé, Jr.", "a@b.example", "x", "a\r\nb\nc"),
            (3, "Ünï Çödé, Jr.", "a@b.example", "x", "a\r\nb\nc"),
            (4, "x" * 5000, "comma,inside", "semi;colon", "\n")]
    df = spark.createDataFrame(rows, schemas.CLIENT_RECORDS)
    write_csv(df, f"{scratch}/csv", num_files=3)
    assert _bag(read_csv(spark, f"{scratch}/csv", schemas.CLIENT_RECORDS)) == Counter(rows)
    assert all(not line.startswith(",") for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")
               for line in open(f"{scratch}/csv/{f}", encoding="utf-8").readlines()[:1])


def _split_input(spark, scratch, name, parts, only=None):
    """Copy one landed table into ``parts`` Parquet files in a folder, as files would arrive."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    folder = f"{scratch}/in"
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts) if only is None else only:
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}.parquet/part-{i}.parquet")
    return folder


def test_bank_ingest_resumes_without_loss_or_repeat(spark, scratch):
    folder = _split_input(spark, scratch, "bank_movements", 4, only=[0, 1])
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    first = ingest.streaming_bank_ingest(spark, folder, table, ck, max_files=1)
    assert _bag(first) == _bag(bank.etl_bank_transactions(spark, folder))
    # more files land before the second start
    _split_input(spark, scratch, "bank_movements", 4, only=[2, 3])
    again = ingest.streaming_bank_ingest(spark, folder, table, ck, max_files=1)
    expected = _bag(bank.etl_bank_transactions(spark, folder))
    assert _bag(again) == expected


def test_trade_ingest_equals_batch(spark, scratch):
    folder = _split_input(spark, scratch, "trades", 3)
    from martworks.plans import trades
    got = ingest.streaming_trade_ingest(spark, folder, f"{scratch}/t", f"{scratch}/c", max_files=1)
    assert _bag(got) == _bag(trades.etl_security_transactions(spark, folder))


def test_rate_stream_restart_keeps_one_row_per_code_and_date(spark, scratch):
    folder = _split_input(spark, scratch, "rate_feed", 4, only=[1, 3])
    root = f"{scratch}/rates"
    query = marts.start_rate_stream(spark, folder, root, max_files=1)
    query.awaitTermination()
    _split_input(spark, scratch, "rate_feed", 4, only=[0, 2])
    resumed = marts.streaming_rate_ingest(spark, folder, root=root)
    assert _bag(resumed) == _bag(rates.etl_rates(spark, folder))


def test_daily_flows_stream_equals_batch(spark, scratch):
    folder = _split_input(spark, scratch, "bank_movements", 3)
    got = marts.streaming_daily_flows(spark, folder, root=f"{scratch}/flows")
    assert _bag(got) == _bag(bank.daily_bank_flows(spark, folder))


def test_rate_history_append_never_duplicates(spark, scratch):
    source = data_dir("sf0.001")
    path = f"{scratch}/history"
    rates.etl_rates(spark, source, history_path=path, rejects_path=f"{scratch}/rejects")
    rates.etl_rates(spark, source, history_path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("char_code", "rate_date").distinct().count()
    assert stored.count() == rates.etl_rates(spark, source).count()
    assert spark.read.parquet(f"{scratch}/rejects").filter("reason = 'malformed'").count() > 0


def _land(table, folder, name, parts, upto):
    """Write the first ``upto`` of ``parts`` slices of ``table`` as files of ``folder/name.parquet``."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = f"{folder}/{name}.parquet/part-{i}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


def test_streaming_ranking_survives_restart_and_arrival_order(spark, scratch):
    from martworks.plans import rankings
    src = data_dir("sf0.001")
    folder = f"{scratch}/in"
    os.makedirs(folder)
    os.symlink(f"{src}/client_records.parquet", f"{folder}/client_records.parquet")
    moves = pq.read_table(f"{src}/bank_movements.parquet")
    # rates arrive in reverse order of landing, to check that arrival order does not matter
    feed = pq.read_table(f"{src}/rate_feed.parquet")
    feed = feed.take(list(reversed(range(feed.num_rows))))
    root = f"{scratch}/ranking"
    _land(moves, folder, "bank_movements", 3, 2)
    _land(feed, folder, "rate_feed", 3, 1)
    marts.streaming_top_clients_bank(spark, folder, root=root, max_files=1)
    _land(moves, folder, "bank_movements", 3, 3)
    _land(feed, folder, "rate_feed", 3, 3)
    final = marts.streaming_top_clients_bank(spark, folder, root=root, max_files=1)
    assert final.collect() == rankings.top_clients_bank(spark, src).collect()
    # the last batch wrote only the totals that its file changed
    last = moves.slice(2 * -(-moves.num_rows // 3)).to_pylist()
    changed = {(r["client_id"], r["transaction_type"]) for r in last if r["currency"] == "USD"}
    assert spark.read.parquet(f"{root}/totals/batch=2").count() == len(changed)


def test_stored_changes_give_the_newest_row_of_each_key(spark, scratch):
    schema = schemas.struct(("k", schemas.BIGINT), ("v", schemas.STR))
    root, want = f"{scratch}/changes", {}
    read = lambda **kw: {r.k: r.v for r in read_changes(spark, root, ["k"], schema, compact_every=3, **kw).collect()}
    assert read() == {}
    for batch_id, rows in enumerate([{1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}, {}, {2: "e"}]):
        for _ in range(2 if batch_id in (3, 5) else 1):      # a replayed batch changes nothing
            write_changes(spark.createDataFrame(list(rows.items()), schema), batch_id, root, ["k"], schema, compact_every=3)
        want |= rows
        assert read() == want
    assert read(before=4) == {1: "d", 2: None, 3: "c"}
    assert [spark.read.parquet(f"{root}/batch={i}").count() for i in range(6)] == [2, 1, 1, 3, 0, 1]


def test_etl_appends_and_a_failed_run_leaves_the_table_unchanged(spark, scratch):
    from decimal import Decimal

    import pytest
    from martworks.plans import clients, trades

    source = data_dir("sf0.001")
    table = f"{scratch}/bank_transactions"
    bank.etl_bank_transactions(spark, source, target_path=table)
    first = spark.read.parquet(table).count()
    # made-up landing folder whose only movement has an unparseable date
    bad_dir = f"{scratch}/bad"
    spark.createDataFrame([(1, 1000, "07/01/2025 12:00", "deposit", None, "USD", Decimal("1.00"))],
                          schemas.BANK_MOVEMENTS).write.parquet(f"{bad_dir}/bank_movements.parquet")
    with pytest.raises(Exception, match="unparseable transaction_date"):
        bank.etl_bank_transactions(spark, bad_dir, target_path=table)
    assert spark.read.parquet(table).count() == first
    bank.etl_bank_transactions(spark, source, target_path=table)
    assert spark.read.parquet(table).count() == 2 * first

    clients.etl_clients(spark, source, target_path=f"{scratch}/clients")
    trades.etl_securities(spark, source, target_path=f"{scratch}/securities")
    trades.etl_security_transactions(spark, source, target_path=f"{scratch}/security_transactions")
    assert _bag(spark.read.parquet(f"{scratch}/clients")) == _bag(clients.etl_clients(spark, source))
    assert spark.read.parquet(f"{scratch}/securities").count() == spark.read.parquet(
        f"{source}/instruments.parquet").count()
