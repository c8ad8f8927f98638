"""Unsupervised anomaly scoring and ranking for the nodes of a single snapshot."""

import math
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.operators.graph import compute_degrees
from decoytrail.operators.ordering import with_row_index
from decoytrail.schemas import ATTRIBUTES
from decoytrail.storage.scratch import stage

# Signals are binned on a log scale, with this many bins per factor of e. Any double or count then falls into one of
# a few thousand bins, so the histograms are small enough to collect to the driver.
NUM_GRADES = 20


def compute_anomaly_scores(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, attribute_surprise, inbound_surprise, outbound_surprise, anomaly_score, rank)`` for each node.

    Decoys are configured and connected manually, so they have less consistent attributes than real machines and see
    little traffic. A signal's *surprise* is the negative log of the fraction of nodes that are at least as extreme,
    which makes the three signals comparable. The score is their sum, and rank 1 is the most anomalous node.
    """
    log_features = nodes.selectExpr(
        "id", *(f"{_signed_log_sql(name)} AS {name}" for name in ATTRIBUTES)
    )
    binned = stage(
        log_features.selectExpr("id", f"{_mahalanobis_sql(log_features)} AS misfit")
        .join(compute_degrees(edges.filter("src != dst")), "id", "left")
        .fillna(0)
        .selectExpr(
            "id",
            f"floor({NUM_GRADES} * log1p(misfit)) AS attribute",
            f"-floor({NUM_GRADES} * log1p(n_in)) AS inbound",
            f"-floor({NUM_GRADES} * log1p(n_out)) AS outbound",
        )
    )
    signals = binned.columns[1:]
    histograms = (
        binned.unpivot([], signals, "signal", "grade")
        .groupBy("signal", "grade")
        .count()
        .collect()
    )
    scored = binned.select(
        "id",
        *(_surprise(name, histograms).alias(f"{name}_surprise") for name in signals),
    )
    scored = scored.selectExpr(
        "*", f"{' + '.join(scored.columns[1:])} AS anomaly_score"
    )
    ranked = with_row_index(scored, [], [F.desc("anomaly_score"), "id"], "place")
    return ranked.selectExpr(*scored.columns, "place + 1 AS rank")


def _signed_log_sql(col_name: str) -> str:
    clamped = f"greatest(least(double({col_name}), 1E300D), -1E300D)"
    return f"sign({clamped}) * log1p(abs({clamped}))"


def _mahalanobis_sql(log_features: DataFrame) -> str:
    """Build SQL for the squared Mahalanobis distance of a node's attributes from the mean."""
    index_pairs = list(combinations_with_replacement(range(len(ATTRIBUTES)), 2))
    means, moments = aggregate(
        log_features,
        [],
        means=f"array({', '.join(f'coalesce(avg({name}), 0)' for name in ATTRIBUTES)})",
        moments=f"array({', '.join(f'coalesce(avg({ATTRIBUTES[i]} * {ATTRIBUTES[j]}), 0)' for i, j in index_pairs)})",
    ).first()
    covariance = np.zeros((len(ATTRIBUTES),) * 2)
    for (i, j), moment in zip(index_pairs, moments, strict=True):
        covariance[i, j] = covariance[j, i] = moment - means[i] * means[j]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)

    terms = ["0D"]
    for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T, strict=True):
        if eigenvalue > 1e-9:
            projection = " + ".join(
                f"{weight}D * {name}"
                for weight, name in zip(eigenvector, ATTRIBUTES, strict=True)
            )
            terms.append(
                f"pow({projection} - ({eigenvector @ means}D), 2) / {eigenvalue}D"
            )
    return " + ".join(terms)


def _surprise(signal: str, histograms: list) -> Column:
    """Map a node's bin to its negative log upper-tail probability in the signal's histogram."""
    bins_desc = sorted(
        ((bin_id, n) for name, bin_id, n in histograms if name == signal), reverse=True
    )
    tail_counts = list(accumulate(n for _, n in bins_desc))
    entries = (
        f"{bin_id}L, {math.log(tail_counts[-1] / tail_count)}D"
        for (bin_id, _), tail_count in zip(bins_desc, tail_counts, strict=True)
    )
    return F.expr(f"CAST(map({', '.join(entries)}) AS MAP<BIGINT, DOUBLE>)[{signal}]")
