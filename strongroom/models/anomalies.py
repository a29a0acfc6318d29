"""Per-payer anomaly scoring of payments by amount, timing and document type.

Each payment is compared with its payer's *other* payments (leave-one-out), so an outlier cannot
mask itself by inflating the baseline variance. Estimates for payers with little history shrink
towards peers of the same legal type. Each surprise is a negative log-likelihood, so the three sum
to a single score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    log,
    log1p,
    struct,
    var_pop,
)

from strongroom.functions.text import clean_text
from strongroom.operators.joins import join_lookup
from strongroom.operators.ranks import with_global_row_number
from strongroom.operators.rows import first_matching_label
from strongroom.sources.payments import PAY_KEY, VERSION_COLUMNS
from strongroom.storage.scratch import as_table

# Minimum per-payer standard deviation of each measure: 10% for amount, three days for timing.
_MIN_SPREAD = {"amount": 0.1, "timing": 3.0}
# Weight of the peer group prior in a payer's mean and variance, as a pseudo-count of payments.
_PEER_WEIGHT_IN_MEAN = 0.25
_PEER_WEIGHT_IN_SPREAD = 4.0
# Degrees of freedom of the Student's t-distribution; low because payment behaviour is heavy-tailed.
_TAIL = 4.0


def score_anomalies(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return each current payment with its three surprise scores, their sum and the top reason."""
    payments = as_table(
        payments.select(
            *PAY_KEY,
            *VERSION_COLUMNS,
            log(F.abs("sum")).alias("amount"),
            datediff("pay_date", "billing_month").cast("double").alias("timing"),
        )
    )
    doc_type_counts = payments.groupBy("user_id", "pay_doc_type").agg(
        count("*").alias("of_kind")
    )
    baselines = join_lookup(
        doc_type_counts, _compute_payer_baselines(payments, users), ["user_id"]
    )
    surprises = {name: _surprise(name) for name in _MIN_SPREAD}
    surprises["document"] = log(col("payments") / col("of_kind"))
    scored = join_lookup(payments, baselines, ["user_id", "pay_doc_type"]).select(
        *PAY_KEY,
        *VERSION_COLUMNS,
        *(value.alias(f"{name}_surprise") for name, value in surprises.items()),
    )
    components = {name: col(f"{name}_surprise") for name in surprises}
    is_largest = {
        name: component == greatest(*components.values())
        for name, component in components.items()
    }
    return scored.withColumns(
        {
            "anomaly_score": F.round(sum(components.values()), 6),
            "reason": first_matching_label(is_largest),
        }
    )


def with_review_rank(scores: DataFrame) -> DataFrame:
    """Rank all payments by descending anomaly score in parallel, breaking ties by pay key."""
    return with_global_row_number(
        scores, [desc("anomaly_score"), *PAY_KEY], "review_rank"
    )


def _compute_payer_baselines(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each payer's count, mean and variance per measure, with peer group statistics."""
    payer_aggs = [
        struct(
            count(name).alias("n"),
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
        ).alias(f"own_{name}")
        for name in _MIN_SPREAD
    ]
    peer_groups = users.select("user_id", clean_text("legal_type").alias("peer_group"))
    payers = payments.groupBy("user_id").agg(count("*").alias("payments"), *payer_aggs)
    payers = payers.join(peer_groups, "user_id", "left")
    peer_aggs = [
        struct(
            avg(f"own_{name}.mean").alias("mean"),
            avg(f"own_{name}.variance").alias("variance"),
            var_pop(f"own_{name}.mean").alias("between"),
        ).alias(f"peer_{name}")
        for name in _MIN_SPREAD
    ]
    return join_lookup(
        payers, payers.groupBy("peer_group").agg(*peer_aggs), ["peer_group"]
    )


def _surprise(name: str) -> Column:
    """Score how far a measure deviates from the payer's other payments, or 0 if it is null."""
    value = col(name)
    payer_stats = col(f"own_{name}")
    peer_stats = col(f"peer_{name}")
    others_count = payer_stats["n"] - 1
    others_sum = payer_stats["n"] * payer_stats["mean"] - value
    variance_contribution = (value - payer_stats["mean"]) ** 2 / greatest(
        others_count, lit(1)
    )
    others_sum_squares = greatest(
        payer_stats["n"] * (payer_stats["variance"] - variance_contribution), lit(0.0)
    )

    shrinkage = _PEER_WEIGHT_IN_MEAN / (others_count + _PEER_WEIGHT_IN_MEAN)
    mean = (others_sum + _PEER_WEIGHT_IN_MEAN * peer_stats["mean"]) / (
        others_count + _PEER_WEIGHT_IN_MEAN
    )
    sum_squares = others_sum_squares + _PEER_WEIGHT_IN_SPREAD * peer_stats["variance"]
    variance = (
        sum_squares / (others_count + _PEER_WEIGHT_IN_SPREAD)
        + shrinkage * peer_stats["between"]
    )
    z_squared = (value - mean) ** 2 / (variance + _MIN_SPREAD[name] ** 2)
    return coalesce((_TAIL + 1) / 2 * log1p(z_squared / _TAIL), lit(0.0))
