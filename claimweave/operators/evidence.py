"""Link socially close, matching claims using a sparse edge set that preserves connected components.

Claims are assigned to social groups (``circle``), within which any two are socially close: a contact shared by several
policyholders, a social tie, or otherwise the policyholder alone. Each group has a match key (``desk``) per adjuster,
provider and claim type. In a large group, the claims under each match key are bucketed into cells of mutually matching
claims, and each claim is linked to the minimum claim id in its cell. In other groups, each claim is its own cell. The
cells under a match key are sorted by day, and each is linked to a few of its neighbours.
A group of a million claims therefore produces about a million edges rather than half a trillion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from claimweave import limits
from claimweave.functions import rules
from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import ADDRESS_KEY, PHONE_KEY, by_contact
from claimweave.operators.joins import skew_join, lookup_join
from claimweave.operators.sieves import Sieve
from claimweave.operators.stages import Stage, stage
from claimweave.session import shuffle_partition_count

# Any two amounts in the same bin are within tolerance of the larger one; amounts more than two bins apart never are.
_AMOUNT_BIN_WIDTH = -0.95 * math.log(1 - rules.AMOUNT_TOLERANCE)
_AMOUNT_BIN_RADIUS = 2

_MEMBERS_PER_TASK = 250_000

_HOLDER_KEY = "concat('h', policyholder_id)"

_VISITS_TYPE = "ARRAY<STRUCT<desk: STRING, day: INT>>"
LIST_COLUMNS_SCHEMA = (
    f"visits {_VISITS_TYPE}, services BIGINT, tie_circles ARRAY<STRING>, ties BIGINT"
)
_LIST_COLUMN_DEFAULTS = dict(
    visits=f"NULL::{_VISITS_TYPE}",
    services="0L",
    tie_circles="NULL::ARRAY<STRING>",
    ties="0L",
)


class Evidence:
    """Links between ``claims``, which must have the rule columns plus ``address`` and ``phone``.

    Two claims are linked if their policyholders are the same, share a contact or have a social tie, and the claims
    also match on the temporal pattern, their adjuster or a provider.

    The claims may also have the ``LIST_COLUMNS_SCHEMA`` columns, which denormalise :func:`services_to_visits` and
    :func:`ties_to_groups`. In that case, only claims with a non-null ``services`` or ``ties`` are joined to that table.
    """

    def __init__(self, claims: Stage, ties: DataFrame, services: DataFrame):
        has_lists = "visits" in claims.frame.columns

        def filter_needing_join(staged: Stage, table: str) -> Stage:
            return stage(staged.frame.dropna(subset=table)) if has_lists else staged

        grouped = stage(
            _with_social_groups(
                claims.frame
                if has_lists
                else claims.frame.select("*", *aliased_columns(**_LIST_COLUMN_DEFAULTS))
            )
        )
        claim_cols = "claim_id", "policyholder_id", "circles", "ties"
        joined_visits = lookup_join(
            services_to_visits(services),
            filter_needing_join(grouped, "services").select(*claim_cols),
            "claim_id",
        )
        visits = stage(
            joined_visits.distinct().unionByName(
                grouped.frame.selectExpr(*claim_cols, "inline(visits)")
            )
        )
        combined = grouped.frame.drop("visits", "services").unionByName(
            visits.frame, allowMissingColumns=True
        )
        records = Stage(
            combined,
            grouped.rows + visits.rows,
            grouped.size + visits.size,
            grouped.partitions,
        )
        tie_members = stage(_join_ties(filter_needing_join(records, "ties"), ties))
        contact_members = combined.selectExpr("*", "explode(circles) AS circle").select(
            tie_members.frame.columns
        )
        self._members = contact_members.union(tie_members.frame)
        group_sizes = (
            self._members.where("is_claim")
            .groupBy(*aliased_columns(crowd="xxhash64(circle)"))
            .count()
        )
        self._crowds = stage(
            group_sizes.where(f"count > {limits.SMALL_GROUP}").select("crowd")
        )
        self._tasks = max(
            shuffle_partition_count(ties.sparkSession),
            (records.rows + tie_members.rows) // _MEMBERS_PER_TASK,
        )

    def edges(self) -> DataFrame:
        """Return edges (``src``, ``dst``) with the same connected components as the full set of links."""
        return build_match_edges(self._members, self._crowds, self._tasks)

    def edges_of(self, selected_ids: Sieve, subgraph_ids: Sieve) -> DataFrame:
        """Like :meth:`edges`, for links touching ``selected_ids``, links within ``subgraph_ids``, and a few nearby."""
        keyed = _explode_match_keys(self._members)
        block_expr = f"xxhash64(circle, desk, floor(day / {_match_window_days('amount')}) + {{}})".format
        blocks = stage(
            selected_ids.passing(keyed, "claim_id").select(
                *aliased_columns(block=block_expr(0))
            )
        )
        flagged = Sieve.of(blocks).marking(
            keyed, follows=block_expr(-1), meets=block_expr(0), precedes=block_expr(1)
        )
        candidates = subgraph_ids.marking(flagged, is_among="claim_id").where(
            "follows OR meets OR precedes OR is_among"
        )
        return build_match_edges(
            _visits_to_members(candidates), self._crowds, self._tasks
        )


def services_to_visits(services: DataFrame) -> DataFrame:
    """Map each service to its claim id, provider match key (``desk``) and ``day``."""
    return services.selectExpr(
        "claim_id", "'p' || provider_id AS desk", "unix_date(service_date) AS day"
    ).dropna()


def ties_to_groups(ties: DataFrame) -> DataFrame:
    """Explode each tie into one row per policyholder, both with the same group key (``circle``)."""
    pair = "sort_array(array(policyholder_id_1, policyholder_id_2))"
    return ties.selectExpr(
        f"explode({pair}) AS policyholder_id", f"to_json({pair}) AS circle"
    )


def with_social_proximity_flag(
    claims: DataFrame, selected: Stage, ties: DataFrame
) -> DataFrame:
    """Add ``is_close``, flagging claims that are socially close to a selected claim, with a few false positives."""
    keys = {"by_address": ADDRESS_KEY, "by_phone": PHONE_KEY, "by_holder": _HOLDER_KEY}
    both_directions = "stack(2, policyholder_id_1, policyholder_id_2, policyholder_id_2, policyholder_id_1)"
    arcs = ties.selectExpr(f"{both_directions} AS (holder, other)")
    selected_ties = stage(
        Sieve.of(selected.select("policyholder_id")).passing(arcs, "holder")
    )
    selected_keys = selected.frame.selectExpr(
        f"explode(array({', '.join(keys.values())})) AS shared"
    )
    key_filter = Sieve(
        selected_keys.union(selected_ties.frame.selectExpr("'h' || other")),
        len(keys) * selected.rows + selected_ties.rows,
    )
    return key_filter.marking(claims, **keys).selectExpr(
        *claims.columns, f"{' OR '.join(keys)} AS is_close"
    )


def build_match_edges(
    members: DataFrame, large_groups: Stage, num_partitions: int
) -> DataFrame:
    """Build edges connecting the members of a group (``circle``) that match on ``desk`` or ``type_desk``.

    ``large_groups`` holds the hashes of the groups to aggregate into cells and spread across partitions by match key.
    """
    member_cols = "circle", "desk", "type_desk", "day", "amount", "claim_id"
    if not large_groups.rows:
        return _link_adjacent_cells(
            members.selectExpr(
                *member_cols, "double(NULL) AS highest", "int(NULL) AS share"
            ),
            num_partitions,
        )
    flagged = Sieve.of(large_groups).marking(members, is_crowded="xxhash64(circle)")
    cell_keys = ["circle", "desk", "day", "slot"]
    large_group_members = _explode_match_keys(flagged.where("is_crowded"))
    aggregates = aliased_columns(
        amount="min(amount)",
        highest="max(amount)",
        dst="min(claim_id)",
        claims="count(*)",
    )
    cells = stage(large_group_members.groupBy(cell_keys).agg(*aggregates))
    intra_cell_edges = lookup_join(
        large_group_members, cells.where("claims > 1"), cell_keys
    ).selectExpr("claim_id AS src", "dst")
    representatives = _visits_to_members(cells.frame).selectExpr(
        "*", "dst AS claim_id", "hash(desk) AS share"
    )
    small_group_members = flagged.where("NOT is_crowded").select(*member_cols)
    combined = small_group_members.unionByName(
        representatives.select(*member_cols, "highest", "share"),
        allowMissingColumns=True,
    )
    return intra_cell_edges.union(_link_adjacent_cells(combined, num_partitions))


def _with_social_groups(claims: DataFrame) -> DataFrame:
    """Select the rule inputs and add each claim's group keys (``circles``), except for ties that still need a join.

    A contact used by only one policyholder does not form a group.
    """
    contact_groups = by_contact(claims).groupBy(
        *aliased_columns(contact="xxhash64(contact)")
    )
    shared_contacts = contact_groups.agg(
        *aliased_columns(is_shared="min(policyholder_id) != max(policyholder_id)")
    ).where("is_shared")
    contact_filter = Sieve.of(stage(shared_contacts.select("contact")))
    fallback_key = f"IF(by_phone OR tie_circles IS NOT NULL, NULL, {_HOLDER_KEY})"
    group_keys = f"IF(by_address, {ADDRESS_KEY}, {fallback_key}), IF(by_phone, {PHONE_KEY}, NULL)"
    return contact_filter.marking(
        claims, by_address=f"xxhash64({ADDRESS_KEY})", by_phone=f"xxhash64({PHONE_KEY})"
    ).selectExpr(
        "claim_id",
        "policyholder_id",
        f"concat(array_compact(array({group_keys})), coalesce(tie_circles, array())) AS circles",
        "'a' || adjuster_id AS desk",
        "unix_date(claim_date) AS day",
        f"IF({rules.COMPARABLE_AMOUNT}, 't' || claim_type, NULL) AS type_desk",
        "double(claim_amount) AS amount",
        "true AS is_claim",
        "visits",
        "services",
        "ties",
    )


def _join_ties(records: Stage, ties: DataFrame) -> DataFrame:
    """Return each claim and service once per tie of its policyholder, with the tie as its group (``circle``)."""
    tie_groups = stage(ties_to_groups(ties).distinct())
    if not (tie_groups.is_small or records.is_small):
        holder_filter = Sieve.of(tie_groups.select("policyholder_id"))
        records = records.multiplied(
            lambda df: holder_filter.passing(df, "policyholder_id"), 1
        )
    projected = records.select("* EXCEPT (circles, ties)")
    return skew_join(projected, tie_groups, ["policyholder_id"]).drop("policyholder_id")


def _explode_match_keys(members: DataFrame) -> DataFrame:
    """Unpivot members into one row per match key (``desk``): the adjuster or provider, and the claim type.

    Only claim type rows have an ``amount``. ``slot`` is its bin, or 0 for rows without one.
    """
    unpivot_expr = "stack(2, desk, double(NULL), type_desk, amount) AS (desk, amount)"
    keyed = members.selectExpr(
        "* EXCEPT (desk, type_desk, amount)", unpivot_expr
    ).dropna(subset=["claim_id", "desk", "day"])
    return keyed.selectExpr(
        "*", f"coalesce(floor(ln(amount) / {_AMOUNT_BIN_WIDTH}D), 0) AS slot"
    )


def _visits_to_members(keyed: DataFrame) -> DataFrame:
    """Convert each unpivoted row back to a member row with only that match key set."""
    key_cols = aliased_columns(
        desk="IF(amount IS NULL, desk, NULL)",
        type_desk="IF(amount IS NULL, NULL, desk)",
    )
    return keyed.select(*keyed.drop("desk", "slot").columns, *key_cols)


def _link_adjacent_cells(cells: DataFrame, num_partitions: int) -> DataFrame:
    """Link cells within the match window that share an amount bin or whose closest amounts match.

    Cells in the same bin are chained by day, so those in the window before (or after) a cell from a lower bin are
    already connected, and that cell only needs comparing with the one that has the lowest amount. A match key without
    amounts has a single bin.
    """
    window_days = _match_window_days("lowest")
    max_day_gap = rules.TEMPORAL_DAYS - 1
    day_window = "OVER (PARTITION BY circle, share, desk ORDER BY day)"
    bin_window = "OVER (PARTITION BY circle, share, desk, met ORDER BY day {})".format
    min_amount_cell = "min(IF(slot = met, struct(lowest, dst), NULL))"
    match_exprs = (
        f"IF({rules.within_tolerance(f'{s}.lowest', 'highest')}, {s}.dst, NULL)"
        for s in ("earlier", "later")
    )
    neighbours = f"IF(slot = met, array(IF(day - before.day < {window_days}, before.dst, NULL)), array({', '.join(match_exprs)}))"
    matched = (
        _explode_match_keys(cells.repartition(num_partitions, "circle", "share"))
        .selectExpr(
            "* EXCEPT (highest)",
            "amount AS lowest",
            "coalesce(highest, amount) AS highest",
            "claim_id AS dst",
        )
        .selectExpr(
            "*",
            f"least(day - lag(day) {day_window}, lead(day) {day_window} - day) AS gap",
        )
        .where(f"gap < {window_days}")
        .selectExpr(
            "*",
            f"explode(sequence(slot, slot + IF(lowest IS NULL, 0, {_AMOUNT_BIN_RADIUS}))) AS met",
        )
        .selectExpr(
            "*",
            f"lag(IF(slot = met, struct(day, dst), NULL)) IGNORE NULLS {bin_window('')} AS before",
            f"{min_amount_cell} {bin_window(f'RANGE {max_day_gap} PRECEDING')} AS earlier",
            f"{min_amount_cell} {bin_window(f'RANGE BETWEEN CURRENT ROW AND {max_day_gap} FOLLOWING')} AS later",
        )
    )
    return matched.selectExpr(f"explode({neighbours}) AS src", "dst").dropna()


def _match_window_days(amount_col: str) -> str:
    """Return a SQL expression for the match window: claims must be fewer than this many days apart."""
    return f"IF({amount_col} IS NULL, {rules.PROVIDER_DAYS}, {rules.TEMPORAL_DAYS})"
