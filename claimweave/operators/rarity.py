"""Rarity scores computed from histograms to avoid a global sort."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimweave.functions.measures import coalesce_to_zero
from claimweave.operators.joins import lookup_join
from claimweave.operators.stages import stage

_BINS_PER_UNIT = 16


@dataclass(frozen=True)
class Signal:
    """A value scored against its peer group (``peers``) on the upper tail, or on both tails if ``two_sided``."""

    value: str
    peers: str = "''"
    two_sided: bool = False


def compute_surprisal_scores(
    df: DataFrame, key: str, signals: Mapping[str, Signal]
) -> DataFrame:
    """Return a ``<signal>_score`` for each key: -ln of the fraction of its peers that are at least as extreme.

    Null values score 0.
    """
    binned = stage(
        df.selectExpr(
            key,
            *(f"{signal.peers} AS {name}_peers" for name, signal in signals.items()),
            *(
                f"floor({_BINS_PER_UNIT} * ({signal.value})) AS {name}_bin"
                for name, signal in signals.items()
            ),
        )
    ).frame
    stack_args = ", ".join(
        f"'{name}', {name}_peers, {name}_bin, {signal.two_sided}"
        for name, signal in signals.items()
    )
    peer_partition = "PARTITION BY signal, peers"
    upper_tail, lower_tail = (
        f"sum(count) OVER ({peer_partition} ORDER BY bin {direction}) / sum(count) OVER ({peer_partition})"
        for direction in ("DESC", "ASC")
    )
    bin_scores = stage(
        binned.selectExpr(
            f"stack({len(signals)}, {stack_args}) AS (signal, peers, bin, two_sided)"
        )
        .where("bin IS NOT NULL")
        .groupBy("signal", "peers", "bin", "two_sided")
        .count()
        .selectExpr(
            "*",
            f"abs(ln(IF(two_sided, least(1, 2 * least({lower_tail}, {upper_tail})), {upper_tail}))) AS score",
        )
    )
    for name in signals:
        signal_scores = bin_scores.where(f"signal = '{name}'").select(
            *(f"{c} AS {name}_{c}" for c in ("peers", "bin", "score"))
        )
        binned = lookup_join(
            binned, signal_scores, [f"{name}_peers", f"{name}_bin"], "left"
        )
    return binned.selectExpr(
        key, *coalesce_to_zero(*(f"{name}_score" for name in signals))
    )
