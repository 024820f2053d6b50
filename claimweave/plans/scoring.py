"""Model-based and statistical scores that prioritise claims and policyholders for investigation."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from claimweave.functions import measures, rules
from claimweave.functions.sql import day_window, aliased_columns, text
from claimweave.operators.contacts import (
    SHARES_CONTACT,
    explode_contact_groups,
    with_contact_counts,
)
from claimweave.operators.joins import lookup_join
from claimweave.operators.learning import (
    feature_array,
    fit_logistic,
    evaluate_predictions,
    with_probability,
)
from claimweave.operators.rarity import Signal, compute_surprisal_scores
from claimweave.operators.stages import stage, union_all
from claimweave.plans.link_networks import link_graph
from claimweave.session import run_concurrently
from claimweave.sources.dataset import Dataset, Source, open_dataset
from claimweave.sources.schemas import CLAIM_TYPES
from claimweave.sources.warehouse import Warehouse
from claimweave.sources.workspace import new_scratch_path

_CONTACT_FEATURES = [
    "address_count > 1",
    "phone_count > 1",
    "address_count > 1 AND phone_count > 1",
    "address_count > 2",
    "phone_count > 2",
    "address_count > 8",
    "phone_count > 8",
]

# Use only features known at filing time, which excludes status, processing time and investigator flags.
_CLAIM_FEATURES = [
    "log_amount IS NULL",
    "log_amount - 7",
    *(f"greatest(log_amount - {knot}, 0)" for knot in (7, 8.5, 10)),
    "delay IS NULL",
    "delay < 0",
    "delay >= 15",
    "delay >= 30",
    "delay >= 60",
    "policy_age IS NULL",
    "policy_age < 0",
    "policy_age < 90",
    "policy_age < 365",
    *(f"quarter(claim_date) = {quarter}" for quarter in (2, 3, 4)),
    *(f"claim_type = {text(claim_type)}" for claim_type in CLAIM_TYPES[1:]),
    *_CONTACT_FEATURES,
]

# Exclude all ring membership flags: even neighbours' flags would leak a policyholder's own label into the model.
_HOLDER_FEATURES = [
    "log1p(claims)",
    "log1p(frauds)",
    "frauds > 0",
    "frauds / claims",
    "log1p(large_claims)",
    "log1p(least(near_frauds, 20))",
    "near_frauds / (near_claims + 2)",
    "near_large_claims / (near_claims + 2)",
    "near_holders + 1 > greatest(address_count, phone_count)",
    "(least(greatest(coalesce(age, 50), 18), 90) - 50) / 20",
    *_CONTACT_FEATURES,
]

# All values are log-scaled. An early claim is one filed before or shortly after the policy start date.
_ANOMALY_SIGNALS = {
    "amount": Signal("log_amount", peers="claim_type"),
    "delay": Signal("asinh(delay)", two_sided=True),
    "early_claim": Signal("-log1p(IF(policy_age < 0, 0, policy_age))"),
    "frequency": Signal("ln(nearby_claims)"),
    "links": Signal("log1p(coalesce(degree, 0))"),
    "contacts": Signal("ln(greatest(address_count, phone_count, 1))"),
}


def fraud_classifier(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2025-07-01",
    model_dir: str | None = None,
    output: Warehouse | None = None,
) -> DataFrame:
    """Train on labelled claims filed before ``cutoff`` and predict a fraud probability for claims from then on.

    The model is saved to ``model_dir``, which must not already exist, and reloaded for scoring.
    Evaluation metrics against the scored period's labels are written to table ``fraud_model_quality``.
    """
    facts = _claim_facts(open_dataset(spark, source), "is_fraud")
    is_past_expr = f"claim_date < DATE{text(str(cutoff))} AS is_past"
    examples = stage(
        facts.selectExpr(
            "claim_id",
            "is_fraud AS label",
            is_past_expr,
            feature_array(_CLAIM_FEATURES),
        )
    ).frame
    model_dir = model_dir or new_scratch_path(spark, "fraud-model")
    fit_logistic(
        examples.where("is_past AND label IS NOT NULL"), len(_CLAIM_FEATURES)
    ).save(model_dir)
    predictions = with_probability(
        examples.where("NOT is_past"), GeneralizedLinearRegressionModel.load(model_dir)
    )
    (output or Warehouse(spark)).replace(
        "fraud_model_quality", evaluate_predictions(predictions)
    )
    return predictions.selectExpr("claim_id", "probability AS fraud_probability")


def ring_member_classifier(
    spark: SparkSession, source: Source, folds: int = 3, output: Warehouse | None = None
) -> DataFrame:
    """Predict each policyholder's probability of fraud ring membership, using investigator flags as labels.

    Predictions are out-of-fold: each fold is scored by a model trained on the others, so a policyholder's
    own label never affects their score. The metrics in table ``ring_model_quality`` are therefore out-of-sample.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2.")
    examples = stage(
        _holder_facts(open_dataset(spark, source)).selectExpr(
            "policyholder_id",
            "is_fraud_ring_member AS label",
            f"pmod(xxhash64(policyholder_id), {folds}) AS fold",
            feature_array(_HOLDER_FEATURES),
        )
    ).frame

    def score_fold(fold: int) -> DataFrame:
        model = fit_logistic(
            examples.where(f"fold != {fold} AND label IS NOT NULL"),
            len(_HOLDER_FEATURES),
        )
        return with_probability(examples.where(f"fold = {fold}"), model)

    predictions = union_all(run_concurrently(spark, score_fold, range(folds)))
    (output or Warehouse(spark)).replace(
        "ring_model_quality", evaluate_predictions(predictions)
    )
    return predictions.selectExpr(
        "policyholder_id", "probability AS member_probability"
    )


def claim_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an unsupervised anomaly score for each claim.

    Each signal (amount within claim type, filing delay, proximity to the policy start date, the
    policyholder's claim count within 30 days, stored links, shared contacts) is scored as -ln of the fraction
    of claims that are at least as extreme: 3 is about 1 in 20 and 7 about 1 in 1,100. Missing values score 0.
    ``anomaly_score`` is the sum of these scores, and ``main_reason`` names the highest-scoring signal.
    """
    dataset = open_dataset(spark, source)
    claims = stage(_claim_facts(dataset)).frame
    window_clause = day_window(
        ["policyholder_id"], rules.TEMPORAL_DAYS - 1, rules.TEMPORAL_DAYS - 1
    )
    join_keys = ["policyholder_id", "claim_date"]
    rolling_counts = (
        claims.groupBy(join_keys)
        .count()
        .selectExpr(*join_keys, f"sum(count) {window_clause} AS nearby_claims")
    )
    degrees = link_graph(dataset).degrees.toDF("claim_id", "degree")
    facts = lookup_join(claims, rolling_counts, join_keys, "left").join(
        degrees, "claim_id", "left"
    )
    score_cols = [f"{name}_score" for name in _ANOMALY_SIGNALS]
    reasons = ", ".join(
        f"struct({name}_score AS score, '{name}' AS reason)"
        for name in _ANOMALY_SIGNALS
    )
    return compute_surprisal_scores(facts, "claim_id", _ANOMALY_SIGNALS).selectExpr(
        "claim_id",
        f"{' + '.join(score_cols)} AS anomaly_score",
        f"greatest({reasons}).reason AS main_reason",
        *score_cols,
    )


def _claim_facts(dataset: Dataset, *extra_cols: str) -> DataFrame:
    claims = dataset.claims(
        "policyholder_id",
        "claim_type",
        "claim_date",
        "incident_date",
        "claim_amount",
        *extra_cols,
    )
    holders = with_contact_counts(
        dataset.holders("address", "phone", "policy_start_date")
    )
    return lookup_join(claims, holders, "policyholder_id", "left").selectExpr(
        "claim_id",
        "policyholder_id",
        "claim_type",
        "claim_date",
        f"IF({rules.COMPARABLE_AMOUNT}, log1p(claim_amount), NULL) AS log_amount",
        "datediff(claim_date, incident_date) AS delay",
        "datediff(claim_date, policy_start_date) AS policy_age",
        "address_count",
        "phone_count",
        *extra_cols,
    )


def _holder_facts(dataset: Dataset) -> DataFrame:
    """Aggregate each policyholder's claim history, with ``near_...`` totals for others who share a contact."""
    claim_aggs = {
        "claims": measures.CLAIM_COUNT,
        "frauds": measures.FRAUD_COUNT,
        "large_claims": f"count_if(claim_amount > {rules.HIGH_VALUE_AMOUNT})",
    }
    claim_stats = (
        dataset.claims("policyholder_id", "claim_amount", "is_fraud")
        .groupBy("policyholder_id")
        .agg(*aliased_columns(**claim_aggs))
    )
    holders = stage(
        with_contact_counts(
            dataset.holders("address", "phone", "age", "is_fraud_ring_member")
        )
        .join(claim_stats, "policyholder_id", "left")
        .selectExpr("*", "1 AS holders")
    ).frame
    count_cols = [*claim_aggs, "holders"]
    contact_groups = explode_contact_groups(holders.where(SHARES_CONTACT))
    totals = contact_groups.groupBy("circle").agg(
        *aliased_columns(**{f"all_{name}": f"sum({name})" for name in count_cols})
    )
    neighbour_aggs = {
        f"near_{name}": f"sum(sign * (coalesce(all_{name}, 0) - coalesce({name}, 0)))"
        for name in count_cols
    }
    neighbour_stats = (
        lookup_join(contact_groups, totals, "circle")
        .groupBy("policyholder_id")
        .agg(*aliased_columns(**neighbour_aggs))
    )
    return holders.join(neighbour_stats, "policyholder_id", "left").selectExpr(
        *holders.columns, *measures.coalesce_to_zero(*neighbour_aggs)
    )
