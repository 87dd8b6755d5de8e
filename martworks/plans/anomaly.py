"""Unsupervised anomaly scores for bank movements.

The model is learned from the movements themselves, without labels:

* per currency, a robust centre and spread of amounts: the median and the
  interquartile range (``percentile_approx``, a bounded mergeable summary);
* per client and currency, a baseline amount: the mean of the client's *other*
  movements (leave-one-out, so an outlier does not mask itself), shrunk
  toward the currency median with a prior weight of ``prior_rows`` movements;
* amount score: how many robust spreads (IQR / 1.349) the amount lies above
  the client's baseline;
* burst score: ``log2`` of the number of movements the client made at the
  same instant (one movement scores 0, a burst of 100 about 6.6);
* ``anomaly_score`` is the larger of the two and ``is_anomaly`` marks scores
  above ``threshold``.

Client statistics are sums and counts aggregated with map-side combine, so a
client holding a third of all rows is summed in pieces; joining them back to
the movements splits heavy clients over salted buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.timeparse import parse_transaction_ts
from martworks.operators.skew import heavy_keys, salted_join
from martworks.sources.tables import read_input


def score_movements(movements: DataFrame, prior_rows: float = 5.0, threshold: float = 4.0) -> DataFrame:
    m = (movements.withColumn("ts", parse_transaction_ts("transaction_date"))
         .withColumn("x", F.col("amount").cast("double")))
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], 10000)
    currency = (m.groupBy("currency").agg(q.alias("q"))
                .select("currency", F.col("q")[1].alias("c_med"),
                        F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01)).alias("c_scale")))
    client = m.groupBy("client_id", "currency").agg(F.count(F.lit(1)).alias("k_n"), F.sum("x").alias("k_s"))
    bursts = (m.filter(F.col("transaction_date").isNotNull()).groupBy("client_id", "ts")
              .agg(F.count(F.lit(1)).alias("burst_rows")))
    w = F.lit(prior_rows)
    baseline = (F.col("k_s") - F.col("x") + w * F.col("c_med")) / (F.col("k_n") - 1 + w)
    hot = heavy_keys(movements, ["client_id"])
    with_client = salted_join(m.join(F.broadcast(currency), "currency"), client, ["client_id", "currency"],
                              heavy=hot)
    scored = (salted_join(with_client, bursts, ["client_id", "ts"], "left", heavy=hot)
              .withColumn("burst_rows", F.coalesce("burst_rows", F.lit(1)).cast("long"))
              .withColumn("amount_z", (F.col("x") - baseline) / F.col("c_scale"))
              .withColumn("burst_z", F.log(F.col("burst_rows").cast("double")) / math.log(2)))
    score = F.greatest("amount_z", "burst_z")
    return scored.select(
        "client_id", F.col("ts").alias("transaction_date"), "transaction_type", "currency", "amount",
        F.round("amount_z", 4).alias("amount_z"), "burst_rows",
        F.round(score, 4).alias("anomaly_score"), (score > threshold).alias("is_anomaly"))


def movement_anomaly_scores(spark: SparkSession, source_dir: str, prior_rows: float = 5.0,
                            threshold: float = 4.0) -> DataFrame:
    """One scored row per bank movement, repeats included."""
    return score_movements(read_input(spark, source_dir, "bank_movements"), prior_rows, threshold)
