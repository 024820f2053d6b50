"""A community detection sweep shuffles each arc once and selects the same moves regardless of partitioning."""

from claimweave import limits
from claimweave.operators import modularity
from claimweave.operators.graph import both_ways
from tests.compare import assert_same_rows, collect_rows
from tests.volume import shuffle_meter


def test_sweep_without_broadcast_shuffles_each_arc_once(spark, monkeypatch):
    session, num_edges = spark.newSession(), 30_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    endpoint_exprs = (
        f"pmod(xxhash64('{column}', id), 2000) AS {column}" for column in ("src", "dst")
    )
    arcs = modularity._sum_arc_weights(
        both_ways(
            session.range(num_edges).selectExpr(*endpoint_exprs, "100L AS weight")
        )
    )

    def build_first_sweep():
        nodes, outgoing_arcs = modularity._init_level(arcs)
        return modularity._find_best_moves(outgoing_arcs, nodes, 200 * num_edges, 0)

    broadcast_moves = collect_rows(build_first_sweep())
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(modularity, "_LOT_VOLUME", 2_000, raising=False)
    moves_df = build_first_sweep()
    with shuffle_meter(session) as shuffle_metrics:
        assert_same_rows(moves_df, broadcast_moves)
    assert 0 < shuffle_metrics.bytes < 32 * 2 * num_edges
