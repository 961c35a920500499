"""Infer true shipment statuses and vendor reliability from inter-vendor agreement alone.

Each vendor is assumed to have a fixed confusion matrix and to make errors independently (Dawid
and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979).
Polls with the same vote combination are equivalent under the model, so Spark aggregates the log
into counts for at most 216 combinations, and the model is fitted to those counts.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, from_json, lit, lower, when

from haulsight.models.supervised import warn_if_not_converged
from haulsight.plans.vendors.statuses import DEFINITE_STATUSES, UNKNOWN, VENDORS

STATUSES = ("pending", *DEFINITE_STATUSES)

# Votes are indices into this tuple. 'other' is informative: two vendors have no pending status.
VOTES = ("silent", "other", *STATUSES)

# Row n holds the vendors' votes in combination n.
_COMBINATIONS = np.array(list(np.ndindex(*[len(VOTES)] * len(VENDORS))))

CONSENSUS_SCHEMA = "true_status string, confidence double, most_trusted_vendor string, vendor_accuracy double"
RELIABILITY_SCHEMA = (
    "source_vendor string, true_status string, reported_status string, chance double, "
    "vendor_accuracy double"
)

TOLERANCE = 1e-9

# Pseudocounts that avoid zero probabilities and prevent label switching between latent statuses.
PRIOR_VOTES, PRIOR_CORRECT_VOTES = 0.1, 2.0


def aggregate_poll_votes(responses: DataFrame) -> DataFrame:
    """Return one row per poll with its number of ``votes`` and their ``combination`` index.

    Responses that refer to a different shipment do not count as votes.
    """
    matches_request = col("shipment_id").isin(col("requested_id"), lit(UNKNOWN))
    vote = array_position(lit(list(STATUSES)), lower("normalised_status")) + 1
    with_votes = responses.withColumn("vote", when(matches_request, vote).otherwise(0))
    votes = [
        F.max(when(col("source_vendor") == v.name, col("vote")).otherwise(0))
        for v in VENDORS
    ]
    combination = sum(
        vote * len(VOTES) ** pos for pos, vote in enumerate(reversed(votes))
    )
    return with_votes.groupBy("poll_id", "requested_id").agg(
        combination.cast("int").alias("combination"),
        sum((vote > 0).cast("int") for vote in votes).alias("votes"),
    )


@dataclass(frozen=True)
class Consensus:
    """Dawid-Skene model parameters, estimated from ``polls`` polls.

    ``prevalence[status]`` is the prior probability of a status. ``confusion[vendor, status, vote]``
    is the probability of a vote, given the true status and that the vendor responds.
    """

    prevalence: np.ndarray
    confusion: np.ndarray
    polls: int

    @classmethod
    def fit(cls, polls: DataFrame, max_iterations: int = 10_000) -> "Consensus":
        """Fit the model to the output of ``aggregate_poll_votes`` by expectation-maximisation."""
        counts = np.zeros((len(_COMBINATIONS), 1))
        for combination, count in (
            polls.filter("votes > 0").groupBy("combination").count().collect()
        ):
            counts[combination] = count
        model = cls._from_polls(np.zeros((len(_COMBINATIONS), len(STATUSES))))
        iterations, converged = 0, False
        while not converged and iterations < max_iterations:
            previous_model = model
            model = cls._from_polls(counts * model.posterior())
            converged = (
                np.abs(model.confusion - previous_model.confusion).max() < TOLERANCE
            )
            iterations += 1
        warn_if_not_converged("vendor consensus", converged, iterations)
        return model

    @classmethod
    def _from_polls(cls, poll_counts: np.ndarray) -> "Consensus":
        """Estimate parameters from the expected ``poll_counts[combination, status]`` (M-step)."""
        vote_counts = (
            np.einsum("cs,cvk->vsk", poll_counts, np.eye(len(VOTES))[_COMBINATIONS])
            + PRIOR_VOTES
        )
        vote_counts[:, :, -len(STATUSES) :] += PRIOR_CORRECT_VOTES * np.eye(
            len(STATUSES)
        )
        confusion = vote_counts / vote_counts[:, :, 1:].sum(axis=2, keepdims=True)
        confusion[:, :, 0] = 1
        status_counts = poll_counts.sum(axis=0) + PRIOR_VOTES
        return cls(
            status_counts / status_counts.sum(), confusion, round(poll_counts.sum())
        )

    def posterior(self) -> np.ndarray:
        """Return the posterior probability of each status for each vote combination."""
        likelihoods = [
            confusion[:, votes].T
            for confusion, votes in zip(self.confusion, _COMBINATIONS.T)
        ]
        joint = self.prevalence * np.prod(likelihoods, axis=0)
        return joint / joint.sum(axis=1, keepdims=True)

    def accuracy(self) -> dict[str, float]:
        """Return each vendor's probability of reporting the true status when it responds."""
        recalls = self.confusion[:, :, -len(STATUSES) :].diagonal(axis1=1, axis2=2)
        return {
            vendor.name: float(recall @ self.prevalence)
            for vendor, recall in zip(VENDORS, recalls)
        }


def _struct_array_literal(records: list[dict], schema: str) -> Column:
    return from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")


def build_reliability_table(spark: SparkSession, model: Consensus) -> DataFrame:
    """Return the vendors' confusion matrices as rows, with ``chance`` = P(reported | true)."""
    accuracy = model.accuracy()
    rows = [
        {
            "source_vendor": vendor.name,
            "true_status": status,
            "reported_status": vote,
            "chance": probability,
            "vendor_accuracy": accuracy[vendor.name],
        }
        for vendor, confusion in zip(VENDORS, model.confusion)
        for status, probabilities in zip(STATUSES, confusion)
        for vote, probability in zip(VOTES[1:], probabilities[1:])
    ]
    return spark.tvf.inline(
        _struct_array_literal(rows if model.polls else [], RELIABILITY_SCHEMA)
    )


def infer_true_statuses(polls: DataFrame, model: Consensus) -> DataFrame:
    """Return each poll's most likely status, its probability and the most accurate voting vendor.

    Polls with no votes get the most prevalent status, with its prior probability as confidence.
    """
    posterior = model.posterior()
    accuracy = model.accuracy()
    predictions = []
    for votes, probabilities in zip(_COMBINATIONS, posterior):
        voting_vendors = [vendor.name for vendor, vote in zip(VENDORS, votes) if vote]
        best_vendor = max(voting_vendors, key=accuracy.get, default=None)
        predictions.append(
            {
                "true_status": STATUSES[probabilities.argmax()],
                "confidence": probabilities.max(),
                "most_trusted_vendor": best_vendor,
                "vendor_accuracy": accuracy.get(best_vendor),
            }
        )
    scored = polls.withColumn(
        "verdict",
        _struct_array_literal(predictions, CONSENSUS_SCHEMA)[col("combination")],
    )
    return scored.select("poll_id", "requested_id", "votes", "verdict.*")
