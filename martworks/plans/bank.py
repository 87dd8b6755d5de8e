"""Bank movements: the typed transactions table and movement analytics.

Every aggregate here groups with map-side combine (partial aggregation), so a
client holding a large share of all movements never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions.timeparse import parse_transaction_ts
from martworks.operators.ordering import running_total
from martworks.session import stored
from martworks.plans.rates import rate_history
from martworks.sources.tables import append_table, read_input



def type_bank_movements(movements: DataFrame) -> DataFrame:
    """Movements with ``transaction_date`` parsed strictly to a zone-less timestamp."""
    return movements.select(
        "client_id", "transaction_id",
        parse_transaction_ts("transaction_date").alias("transaction_date"),
        "transaction_type", "account_number", "currency", "amount")


def etl_bank_transactions(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Type bank movement dates and append them to the bank transactions table.

    The append is one Spark write job: a date that fails to parse fails the job
    before its output is committed, so the table is left unchanged.
    """
    typed = type_bank_movements(read_input(spark, source_dir, "bank_movements"))
    return append_table(typed, target_path)


def _dated(spark: SparkSession, source_dir: str) -> DataFrame:
    movements = read_input(spark, source_dir, "bank_movements").filter(F.col("transaction_date").isNotNull())
    return movements.withColumn("ts", parse_transaction_ts("transaction_date"))


def _sum_if(cond, value="amount"):
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0).cast("decimal(25,2)")).cast("decimal(25,2)")


def daily_bank_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and exact sums per calendar day, transaction type and currency."""
    return (_dated(spark, source_dir)
            .groupBy(F.to_date("ts").alias("day"), "transaction_type", "currency")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("decimal(25,2)").alias("total_amount")))


def client_monthly_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client, month and currency: deposits, withdrawals, transfers and net inflow."""
    t = F.col("transaction_type")
    flows = (_dated(spark, source_dir)
             .groupBy("client_id", F.trunc("ts", "month").alias("month"), "currency")
             .agg(_sum_if(t == "deposit").alias("deposits"),
                  _sum_if(t == "withdrawal").alias("withdrawals"),
                  _sum_if(t == "transfer").alias("transfers")))
    return flows.withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast("decimal(26,2)"))


def rate_calendar(history: DataFrame) -> DataFrame:
    """Map each calendar day from the first to the last rate date onto the rate in force.

    A rate holds from its date until the day before the next one.  The table
    has one row per calendar day, so its size is bounded by the span of the
    rate history, not by the number of movements.
    """
    w = Window.partitionBy("char_code").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    spans = history.select("char_code", "rate_date", "value",
                           F.coalesce(F.date_sub(nxt, 1), F.col("rate_date")).alias("until"))
    return spans.select("char_code", "rate_date", "value",
                        F.explode(F.sequence("rate_date", "until")).alias("day"))


def bank_amounts_valued_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movement valued in roubles at the USD rate in force on its own calendar day.

    An as-of join written as an equi-join: the movement day, capped at the
    newest rate date, looks up a broadcast day-to-rate calendar.
    """
    history = rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"])
    newest = history.select(F.max("rate_date")).scalar()
    calendar = (rate_calendar(history).select(
        F.col("day").alias("lookup_day"), F.col("rate_date").alias("asof_date"), F.col("value").alias("asof_value")))
    movements = read_input(spark, source_dir, "bank_movements").withColumn(
        "ts", parse_transaction_ts("transaction_date"))
    usd = F.col("currency") == "USD"
    keyed = movements.withColumn("lookup_day", F.when(usd & F.col("ts").isNotNull(), F.least(F.to_date("ts"), newest)))
    joined = keyed.join(calendar, "lookup_day", "left")
    value_rub = (F.when(F.col("currency") == "RUB", F.col("amount").cast("decimal(28,6)"))
                 .when(usd, (F.col("amount") * F.col("asof_value")).cast("decimal(28,6)")))
    return joined.select("client_id", F.col("ts").alias("transaction_date"), "transaction_type", "currency",
                         "amount", F.when(usd, F.col("asof_date")).alias("rate_date"), value_rub.alias("value_rub"))


def client_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per client seen in bank movements."""
    movements = read_input(spark, source_dir, "bank_movements").withColumn(
        "ts", parse_transaction_ts("transaction_date"))
    cur = F.col("currency")
    return movements.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"),
        F.countDistinct("account_number").alias("n_accounts"),
        _sum_if(cur == "USD").alias("usd_total"),
        _sum_if(cur == "RUB").alias("rub_total"),
    )


def duplicate_movement_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct movement rows that occur more than once, with their number of copies."""
    movements = read_input(spark, source_dir, "bank_movements")
    return (movements.groupBy(*movements.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def bank_burst_detection(spark: SparkSession, source_dir: str, min_rows: int = 20) -> DataFrame:
    """Clients with at least ``min_rows`` movements at one identical instant."""
    cur = F.col("currency")
    return (_dated(spark, source_dir)
            .groupBy("client_id", F.col("ts").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(cur == "USD", 1)).alias("n_usd"),
                 F.count(F.when(cur == "RUB", 1)).alias("n_rub"))
            .filter(F.col("n_rows") >= min_rows))


def exact_lower_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Per group, the smallest value m with at least half of the group's rows <= m.

    Rows are first reduced to a histogram of distinct (group, value) counts,
    which is accumulated along (group, value) over range partitions, so no
    group is ever gathered into one task.
    """
    hist = stored(df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("n")), "histogram")
    sizes = hist.groupBy(group_col).agg(F.sum("n").alias("group_rows"))
    cum = running_total(hist, [group_col, value_col], "n", "cum_all")
    # cum_all runs across groups; subtract the rows of earlier groups.
    firsts = cum.groupBy(group_col).agg(F.min(F.col("cum_all") - F.col("n")).alias("before"))
    ranked = (cum.join(firsts, group_col).join(sizes, group_col)
              .withColumn("cum", F.col("cum_all") - F.col("before")))
    return (ranked.filter(F.col("cum") * 2 >= F.col("group_rows"))
            .groupBy(group_col).agg(F.min(value_col).alias("median_" + value_col)))


def large_amount_outliers(spark: SparkSession, source_dir: str, factor: float = 5) -> DataFrame:
    """Movements whose amount exceeds ``factor`` times the exact median amount of their currency."""
    movements = read_input(spark, source_dir, "bank_movements")
    medians = exact_lower_medians(movements, "currency", "amount")
    return (movements.join(F.broadcast(medians), "currency")
            .filter(F.col("amount") > F.lit(factor) * F.col("median_amount"))
            .select("client_id", "transaction_date", "transaction_type", "currency", "amount",
                    F.col("median_amount").cast("decimal(15,2)").alias("median_amount")))


def approx_distinct_clients_by_month(spark: SparkSession, source_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct clients per month and currency from mergeable theta sketches.

    A theta sketch is exact until a group exceeds 2**lg_nom_entries distinct
    clients and has a relative standard error near ``1/sqrt(2**lg)`` beyond.
    """
    return (_dated(spark, source_dir)
            .groupBy(F.trunc("ts", "month").alias("month"), "currency")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("client_id", lg_nom_entries)).alias("clients")))


def approx_amount_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per currency and type.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``n / accuracy``) and returns amounts that occur in the data.
    """
    movements = read_input(spark, source_dir, "bank_movements")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (movements.groupBy("currency", "transaction_type").agg(q.alias("q"))
            .select("currency", "transaction_type",
                    F.col("q")[0].cast("decimal(15,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(15,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(15,2)").alias("p99")))


def approx_heavy_clients(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Clients each holding more than ``share`` of all movements.

    Counts come from one partially aggregated group-by (one row per client
    after the shuffle), which is exact and cheaper than a sketch at this
    cardinality; the total is an uncorrelated scalar subquery.
    """
    movements = read_input(spark, source_dir, "bank_movements")
    total = movements.select(F.count(F.lit(1))).scalar()
    counts = movements.groupBy("client_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") > F.lit(share) * total)


def client_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client, currency and day with movements: the day's net flow and the running balance.

    Net flow is deposits minus withdrawals (transfers move money between the
    client's own accounts and are left out); the balance is the running sum of
    daily nets in date order.  Movements are first summed per client, currency
    and day, so each window partition holds at most one row per calendar day of
    a client, however many movements that client has.
    """
    t = F.col("transaction_type")
    daily = (_dated(spark, source_dir)
             .groupBy("client_id", "currency", F.to_date("ts").alias("day"))
             .agg(_sum_if(t == "deposit").alias("deposits"), _sum_if(t == "withdrawal").alias("withdrawals"))
             .withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast("decimal(26,2)")))
    w = (Window.partitionBy("client_id", "currency").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("client_id", "currency", "day", "deposits", "withdrawals", "net",
                        F.sum("net").over(w).cast("decimal(36,2)").alias("balance"))


def client_exposure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and day with USD movements: the running USD balance and its value in roubles
    at the USD rate in force that day (null before the first stored rate).

    Builds on ``client_daily_balances`` and looks the rate up in the broadcast
    day-to-rate calendar, so no movement-sized data is shuffled for the rates.
    """
    history = rate_history(read_input(spark, source_dir, "rate_feed"), ["USD"])
    newest = history.select(F.max("rate_date")).scalar()
    calendar = (rate_calendar(history).select(
        F.col("day").alias("lookup_day"), "rate_date", F.col("value").alias("rate")))
    usd = (client_daily_balances(spark, source_dir).filter(F.col("currency") == "USD")
           .withColumn("lookup_day", F.least(F.col("day"), newest)))
    return (usd.join(calendar, "lookup_day", "left")
            .select("client_id", "day", F.col("balance").alias("usd_balance"), "rate_date", "rate",
                    (F.col("balance") * F.col("rate")).cast("decimal(38,6)").alias("balance_rub")))
