"""Entity resolution: propose pairs of master-data users that are likely the same customer.

Users who paid with the same phone or into the same account form a block. Each pair within a block
is scored on everything the two users share, and proposed if it meets the score threshold. A pair
is pruned only when an upper bound proves it cannot meet the threshold, which avoids pairing up
large groups of users who share only a cash desk.

Evidence is summed as log odds, as in Fellegi and Sunter's (1969) record linkage model. The weights
are set by hand, so the score ranks proposals but is not a calibrated probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    isnotnull,
    lit,
    log2,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from strongroom.functions.amounts import or_zero
from strongroom.functions.text import clean_text
from strongroom.operators.joins import join_lookup
from strongroom.operators.rows import drop_null_rows
from strongroom.session import MAX_GROUP_ROWS, get_setting
from strongroom.sources.payments import clean_deliveries
from strongroom.storage.scratch import as_table

PRIOR_LOG_ODDS = -5.0
# Weight of an identifier shared by exactly two users. Households share accounts more than phones.
IDENTIFIER_WEIGHTS = {"phone": 5.0, "account": 2.5}
# (agreement, disagreement) weights; a null value contributes nothing.
ATTRIBUTE_WEIGHTS = {
    "district": (1.5, -1.0),
    "legal_type": (0.5, -2.0),
    "billing_mode": (0.3, -0.3),
}
# Minimum score for data steward review. Matching attributes alone score 0.063, so any threshold
# up to that proposes every pair of users with matching attributes who share a cash desk.
REVIEW_THRESHOLD = 0.1

_BLOCKING_KEY = ("kind", "identifier")
_SCORE_DIGITS = 6


def extract_identifiers(feed: DataFrame) -> DataFrame:
    """Return distinct (user_id, kind, identifier) rows, with phone numbers normalized to digits."""
    identifiers = (
        clean_deliveries(feed, having=["user_id"])
        .select("user_id", *IDENTIFIER_WEIGHTS)
        .distinct()
    )
    digits = regexp_replace("phone", r"\D", "")
    identifiers = identifiers.withColumn("phone", nullif(digits, lit("")))
    return drop_null_rows(
        identifiers.unpivot("user_id", list(IDENTIFIER_WEIGHTS), *_BLOCKING_KEY),
        ["identifier"],
    )


def propose_merges(
    feed: DataFrame, users: DataFrame, survivors: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Return pairs of `user_id` and the lower `match_id` to merge it into, with evidence and score.

    The result is exactly the pairs that share an identifier and score at least `min_score`.
    Without a threshold, the number of pairs grows quadratically with block size.

    `survivors` is the same-as link of past merges. A merged user's identifiers are attributed to
    the surviving user, so pairs that are already merged are never proposed.
    """
    attributes = [clean_text(name).alias(name) for name in ATTRIBUTE_WEIGHTS]
    users = users.select("user_id", *attributes)
    user_identifiers = (
        join_lookup(extract_identifiers(feed), survivors, ["user_id"], "left")
        .select(coalesce("survivor_id", "user_id").alias("user_id"), *_BLOCKING_KEY)
        .distinct()
    )
    user_identifiers = as_table(join_lookup(user_identifiers, users, ["user_id"]))
    blocks = user_identifiers.groupBy(*_BLOCKING_KEY)
    blocks = blocks.agg(F.count("*").alias("holders"), F.min("user_id").alias("first"))
    block_members = as_table(
        join_lookup(user_identifiers, blocks.where("holders > 1"), _BLOCKING_KEY)
    )

    shared_counts = {
        f"shared_{kind}s": count_if(col("kind") == kind) for kind in IDENTIFIER_WEIGHTS
    }
    pairs = _find_shared_identifiers(
        _generate_candidate_pairs(block_members, min_score), block_members
    )
    pairs = pairs.groupBy("user_id", "match_id").agg(
        *(count.alias(name) for name, count in shared_counts.items()),
        sum(_evidence(kind, _rarity(kind)) for kind in IDENTIFIER_WEIGHTS).alias(
            "evidence"
        ),
    )
    matches = users.select(col("user_id").alias("match_id"), struct("*").alias("match"))
    pairs = join_lookup(join_lookup(pairs, users, ["user_id"]), matches, ["match_id"])

    comparisons = {
        name: col(name) == col(f"match.{name}") for name in ATTRIBUTE_WEIGHTS
    }
    log_odds = PRIOR_LOG_ODDS + col("evidence")
    for name, (match_weight, mismatch_weight) in ATTRIBUTE_WEIGHTS.items():
        log_odds += (
            when(comparisons[name], match_weight)
            .when(~comparisons[name], mismatch_weight)
            .otherwise(0.0)
        )
    return pairs.select(
        "user_id",
        "match_id",
        *shared_counts,
        *(is_match.alias(f"same_{name}") for name, is_match in comparisons.items()),
        F.round(_sigmoid(log_odds), _SCORE_DIGITS).alias("match_score"),
    ).where(col("match_score") >= min_score)


def _generate_candidate_pairs(block_members: DataFrame, min_score: float) -> DataFrame:
    """Generate distinct candidate pairs, including every pair that can reach `min_score`.

    Large blocks are hashed into buckets to avoid skew; each pair of buckets gets its own join key.
    """
    prefix_identifiers = as_table(_select_prefix_identifiers(block_members, min_score))
    bucket_size = math.isqrt(
        max(get_setting(block_members.sparkSession, MAX_GROUP_ROWS), 1)
    )
    bucket_counts = prefix_identifiers.groupBy(*_BLOCKING_KEY).agg(
        ceil(F.count("*") / bucket_size).alias("parts")
    )
    salted = join_lookup(prefix_identifiers, bucket_counts, _BLOCKING_KEY).select(
        *_BLOCKING_KEY,
        "user_id",
        pmod(xxhash64("user_id"), col("parts")).alias("part"),
        explode(sequence(lit(0), col("parts") - 1)).alias("other_part"),
    )
    matches = salted.toDF(*_BLOCKING_KEY, "match_id", "other_part", "part")
    pairs = join_lookup(salted, matches, [*_BLOCKING_KEY, "part", "other_part"]).where(
        "match_id < user_id"
    )
    return pairs.select("user_id", "match_id").distinct()


def _select_prefix_identifiers(block_members: DataFrame, min_score: float) -> DataFrame:
    """Keep each user's identifiers that could be the rarest shared by a pair reaching `min_score`.

    The upper bound assumes the pair also shares all of the user's equally or more common
    identifiers and matches on every non-null attribute. It holds for both users, so both keep
    that identifier.
    """
    rarity_by_block_size = block_members.groupBy("user_id", "holders")
    rarity_by_block_size = rarity_by_block_size.agg(
        *(_rarity(kind).alias(kind) for kind in IDENTIFIER_WEIGHTS)
    )
    cumulative_window = Window.partitionBy("user_id").orderBy(desc("holders"))
    max_evidence = sum(
        _evidence(kind, F.sum(kind).over(cumulative_window))
        for kind in IDENTIFIER_WEIGHTS
    )
    upper_bounds = rarity_by_block_size.select(
        "user_id", "holders", max_evidence.alias("evidence")
    )

    log_odds = PRIOR_LOG_ODDS + col("evidence")
    for name, (match_weight, _) in ATTRIBUTE_WEIGHTS.items():
        log_odds += when(isnotnull(name), match_weight).otherwise(0.0)
    # Allow for scores that only reach the threshold after rounding.
    can_reach_threshold = _sigmoid(log_odds) >= min_score - 10**-_SCORE_DIGITS
    members_with_bounds = join_lookup(
        block_members, upper_bounds, ["user_id", "holders"]
    )
    return members_with_bounds.where(can_reach_threshold).select(
        "user_id", *_BLOCKING_KEY
    )


def _find_shared_identifiers(pairs: DataFrame, block_members: DataFrame) -> DataFrame:
    """Return one row per pair and shared identifier.

    The lookup starts from the user with fewer identifiers, so a user with very many does not make
    all of their pairs expensive.
    """
    identifier_counts = block_members.groupBy("user_id").count()
    for id_column in ("user_id", "match_id"):
        pairs = join_lookup(
            pairs, identifier_counts.toDF(id_column, f"{id_column}_uses"), [id_column]
        )
    user_is_smaller_side = col("user_id_uses") <= col("match_id_uses")
    ordered_ids = when(user_is_smaller_side, array("user_id", "match_id")).otherwise(
        array("match_id", "user_id")
    )
    pairs = pairs.select(
        "user_id",
        "match_id",
        ordered_ids[0].alias("one"),
        ordered_ids[1].alias("other"),
    )
    probe_identifiers = join_lookup(
        pairs,
        block_members.select(col("user_id").alias("one"), *_BLOCKING_KEY, "holders"),
        ["one"],
    )
    other_identifiers = block_members.select(
        col("user_id").alias("other"), *_BLOCKING_KEY
    )
    return join_lookup(
        probe_identifiers, other_identifiers, ["other", *_BLOCKING_KEY], "left_semi"
    )


def _rarity(kind: str) -> Column:
    """Sum the inverse frequencies of one kind of identifier, so widely shared ones count less."""
    return or_zero(F.sum(when(col("kind") == kind, 1 / (col("holders") - 1))))


def _evidence(kind: str, rarity: Column) -> Column:
    """Convert rarity to log odds, with diminishing returns for additional identifiers."""
    return IDENTIFIER_WEIGHTS[kind] * log2(1 + rarity)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
