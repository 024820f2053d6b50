"""Traverse the graph of claims linked by shared addresses and phones.

Both traversals take ``starts`` and ``candidates`` with the same columns, including ``claim_id``,
``policyholder_id`` and ``claim_amount``. Candidates may contain duplicates; they are deduplicated only after
filtering to the start claims' neighbourhood. The result has one row per path: the columns of its last
claim, ``root``, ``depth`` and ``path``, the array of its claim ids. No path visits a claim twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from claimweave import limits
from claimweave.functions.sql import aliased_columns, preceding_rows_window
from claimweave.operators.contacts import IS_FIRST_SHARED_CONTACT, by_contact
from claimweave.operators.joins import skew_join, semi_join, lookup_join
from claimweave.operators.ranking import top_per_group
from claimweave.operators.stages import Stage, measure, stage, union_all

_AMOUNT_DESC_ORDER = "claim_amount DESC, claim_id"
_DIFFERENT_HOLDER = "l.policyholder_id != r.policyholder_id"
_LEVELS_PER_PLAN = 4

# Pre-filtering to the start claims' neighbourhood only pays off above this ratio of policyholders to starts.
_HOLDERS_PER_START = 50


def find_top_paths(
    starts: Stage,
    candidates: DataFrame,
    holders: DataFrame,
    max_depth: int,
    level_limit: int,
) -> DataFrame:
    """Beam search for the top ``level_limit`` paths per root and depth, changing policyholder at every hop.

    Paths are ranked by their last claim's amount, then its id, then ``path``; only retained paths are extended.
    """
    roots, candidate_claims = _prepare_walk_inputs(
        starts, candidates, holders, max_depth
    )
    shortlist = stage(shortlist_candidates(candidate_claims, level_limit + max_depth))
    search = _top_paths_single_root if starts.rows <= 1 else _top_paths_multi_root
    return search(roots, shortlist, max_depth, level_limit).drop("address", "phone")


def find_all_paths(
    starts: Stage, candidates: DataFrame, holders: DataFrame, max_depth: int
) -> DataFrame:
    """Return all paths up to ``max_depth``, including hops between claims of the same policyholder."""
    roots, candidate_claims = _prepare_walk_inputs(
        starts, candidates, holders, max_depth
    )
    keyed_candidates = stage(by_contact(candidate_claims))

    def expand_level(level: Stage, _depth: int) -> DataFrame:
        return _extend_paths(
            skew_join(_key_by_contact(level), keyed_candidates, ["contact"]),
            roots.columns,
        )

    return _expand_levels(roots, expand_level, max_depth).drop("address", "phone")


def _top_paths_single_root(
    roots: DataFrame, offered: Stage, max_depth: int, level_limit: int
) -> DataFrame:
    """Search from one root. ``level_limit`` bounds each level, so levels can be broadcast and chained in one plan."""
    order = [desc("claim_amount"), "claim_id", "path"]
    levels = [roots]
    for depth in range(max_depth):
        if depth and depth % _LEVELS_PER_PLAN == 0:
            levels[-1] = stage(levels[-1]).frame
        frontier = by_contact(levels[-1]).alias("l")
        candidates = offered.frame.alias("r")
        frontier, candidates = (
            (frontier, broadcast(candidates))
            if offered.is_small
            else (broadcast(frontier), candidates)
        )
        extended = _extend_paths(
            frontier.join(candidates, "contact").where(_DIFFERENT_HOLDER), roots.columns
        )
        levels.append(extended.orderBy(*order).limit(level_limit))
    return stage(union_all(levels)).frame


def _top_paths_multi_root(
    roots: DataFrame, offered: Stage, max_depth: int, level_limit: int
) -> DataFrame:
    """Search from one representative per group of equivalent roots, then copy its paths to the others."""

    def expand_level(level: Stage, depth: int) -> DataFrame:
        frontier = _key_by_contact(level).multiplied(
            lambda df: _with_candidate_limits(df, level_limit, depth), 1
        )
        is_eligible = f"{_DIFFERENT_HOLDER} AND r.rivals < l.rival_quota AND r.place <= l.holder_quota"
        extended = _extend_paths(
            skew_join(frontier, offered, ["contact"]).where(is_eligible), roots.columns
        )
        return top_per_group(
            extended, "root", f"{_AMOUNT_DESC_ORDER}, path", level_limit
        )

    staged_roots = stage(roots).frame
    root_mapping = _group_equivalent_roots(staged_roots, offered.frame)
    paths = _expand_levels(
        lookup_join(
            staged_roots,
            root_mapping.where("twin = root").select("root"),
            "root",
            "left_semi",
        ),
        expand_level,
        max_depth,
    )
    copied_paths = skew_join(
        root_mapping, measure(paths.where("depth > 0")), ["root"]
    ).selectExpr(
        *_claim_columns(roots.columns),
        "twin AS root",
        "depth",
        "concat(array(twin), slice(path, 2, depth)) AS path",
    )
    return staged_roots.unionByName(copied_paths)


def _expand_levels(
    roots: DataFrame, expand_level: Callable[[Stage, int], DataFrame], max_depth: int
) -> DataFrame:
    levels = [stage(roots)]
    for depth in range(1, max_depth + 1):
        if not levels[-1].rows:
            break
        levels.append(stage(expand_level(levels[-1], depth)))
    return union_all(level.frame for level in levels)


def _extend_paths(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Extend each path ``l`` with the claim ``r`` joined on ``contact``, skipping visited claims."""
    return joined.where(
        f"{IS_FIRST_SHARED_CONTACT} AND NOT array_contains(l.path, r.claim_id)"
    ).selectExpr(
        *(f"r.{column}" for column in _claim_columns(columns)),
        "l.root",
        "l.depth + 1 AS depth",
        "concat(l.path, array(r.claim_id)) AS path",
    )


def _claim_columns(columns: list[str]) -> list[str]:
    return [column for column in columns if column not in ("root", "depth", "path")]


def _prepare_walk_inputs(
    starts: Stage, candidates: DataFrame, holders: DataFrame, max_depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the depth-0 paths and deduplicated candidates, both joined to their policyholder's contacts."""
    reachable: DataFrame | Stage = holders
    if holders.count() > max(limits.LARGE_TABLE_ROWS, _HOLDERS_PER_START * starts.rows):
        reachable = _find_holders_within_hops(starts, holders, max_depth)
    roots = lookup_join(starts.frame, reachable, "policyholder_id", "left").selectExpr(
        "*", "claim_id AS root", "0 AS depth", "array(claim_id) AS path"
    )
    return roots, lookup_join(candidates, reachable, "policyholder_id").distinct()


def _find_holders_within_hops(starts: Stage, holders: DataFrame, hops: int) -> Stage:
    """Find the policyholders within ``hops`` shared contacts of the start claims, using only scans."""
    reachable = stage(semi_join(holders, starts, "policyholder_id"))
    for _ in range(hops):
        reachable = stage(
            semi_join(by_contact(holders), _key_by_contact(reachable), "contact")
            .drop("contact")
            .distinct()
        )
    return reachable


def _key_by_contact(staged: Stage) -> Stage:
    return staged.multiplied(by_contact, 3)


def shortlist_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep the claims that can rank in a contact's ``top_k`` when any one policyholder is excluded.

    No other claim can end a retained path, so even a placeholder address shared by millions yields only
    a few hundred candidates. ``place`` is a claim's rank within its policyholder, and ``rivals`` is the
    minimum number of higher-ranked claims left at the contact after excluding any one policyholder.
    """
    per_holder = top_per_group(
        candidates, "policyholder_id", _AMOUNT_DESC_ORDER, top_k, rank="place"
    )
    per_contact = top_per_group(
        by_contact(per_holder), "contact", _AMOUNT_DESC_ORDER, 2 * top_k, rank="overall"
    )
    higher_ranked_window = preceding_rows_window("contact", _AMOUNT_DESC_ORDER)
    return (
        per_contact.selectExpr(
            "*",
            f"overall - 1 - coalesce(max(place) {higher_ranked_window}, 0) AS rivals",
        )
        .where(f"rivals < {top_k}")
        .drop("overall")
    )


def _group_equivalent_roots(roots: DataFrame, offered: DataFrame) -> Stage:
    """Map each root with an outgoing edge (``twin``) to a representative ``root`` whose traversal it can reuse.

    A traversal depends only on which of the root's contacts have candidates from other policyholders, and on
    whether its policyholder or the claim itself is shortlisted there. The many roots that share
    a hot address or policyholder therefore need only a few traversals in total.
    """
    holder_ranges = offered.groupBy("contact").agg(
        *aliased_columns(lowest="min(policyholder_id)", highest="max(policyholder_id)")
    )
    holder_claims = offered.groupBy("contact", "policyholder_id").agg(
        *aliased_columns(listed="collect_list(claim_id)")
    )
    shared_contacts = lookup_join(by_contact(roots), holder_ranges, "contact").where(
        "lowest != policyholder_id OR highest != policyholder_id"
    )
    contact_signature = "array(contact, nvl2(listed, policyholder_id, NULL), IF(array_contains(listed, root), root, NULL))"
    signatures = stage(
        lookup_join(
            shared_contacts, holder_claims, ["contact", "policyholder_id"], "left"
        )
        .groupBy(*aliased_columns(twin="root"))
        .agg(
            *aliased_columns(
                outlook=f"to_json(sort_array(collect_list({contact_signature})))"
            )
        )
    ).frame
    representatives = signatures.groupBy("outlook").agg(
        *aliased_columns(root="min(twin)")
    )
    return stage(lookup_join(signatures, representatives, "outlook").drop("outlook"))


def _with_candidate_limits(
    frontier: DataFrame, level_limit: int, depth: int
) -> DataFrame:
    """Add limits on how many shortlisted candidates each path must consider.

    If a claim can extend n paths from one root, it alone produces n of that root's results. So
    ``level_limit / n`` claims are enough, plus the ``depth`` claims that a path may have visited already.
    """
    contact_window = "OVER (PARTITION BY root, contact)"
    with_counts = frontier.selectExpr(
        "*",
        f"count(*) {contact_window} AS askers",
        "count(*) OVER (PARTITION BY root, contact ORDER BY policyholder_id RANGE CURRENT ROW) AS alike",
    )
    return with_counts.selectExpr(
        *frontier.columns,
        f"ceil({level_limit} / askers) + {depth} AS rival_quota",
        f"ceil({level_limit} / greatest(alike, askers - max(alike) {contact_window})) + {depth} AS holder_quota",
    )
