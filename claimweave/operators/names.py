"""Fuzzy name matching between policyholders who share a contact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimweave.functions.cleaning import normal_name
from claimweave.functions.sql import aliased_columns
from claimweave.operators.contacts import IS_FIRST_SHARED_CONTACT, by_contact
from claimweave.operators.joins import skew_join, lookup_join, split_by_group_size
from claimweave.operators.stages import Stage, stage

MAX_EDITS = 2

# Longer names have too many deletion variants, so they are indexed by segment first.
_MAX_DELETION_INDEX_LENGTH = 64


def similar_names(holders: DataFrame) -> DataFrame:
    """Return pairs (``policyholder_id_1``, ``policyholder_id_2``, ``name_distance``) within edit distance 2.

    Small contact groups are compared pairwise. In large groups, only names that share a blocking key are compared.
    """
    normalised = holders.selectExpr(
        "policyholder_id", "address", "phone", f"{normal_name('name')} AS name"
    )
    small, large = split_by_group_size(
        by_contact(normalised.dropna(subset="name")), ["contact"]
    )
    pairs = _filter_similar_pairs(small.alias("l").join(small.alias("r"), "contact"))
    if large is None:
        return pairs

    large_groups = stage(large)
    spellings = stage(
        _find_similar_spellings(
            stage(large_groups.frame.select("contact", "name").distinct())
        )
    )
    queries = stage(skew_join(large_groups, spellings, ["contact", "name"]))
    return pairs.union(
        _filter_similar_pairs(
            skew_join(
                queries,
                large_groups.select("*", "name AS wanted"),
                ["contact", "wanted"],
            )
        )
    )


def _filter_similar_pairs(candidate_pairs: DataFrame) -> DataFrame:
    return (
        candidate_pairs.where(
            f"l.policyholder_id < r.policyholder_id AND {IS_FIRST_SHARED_CONTACT}"
        )
        .selectExpr(
            "l.policyholder_id AS policyholder_id_1",
            "r.policyholder_id AS policyholder_id_2",
            f"levenshtein(l.name, r.name, {MAX_EDITS}) AS name_distance",
        )
        .where("name_distance >= 0")
    )


def _find_similar_spellings(names: Stage) -> DataFrame:
    """Pair each (``contact``, ``name``) with every name at that contact within edit distance 2, as ``wanted``.

    Nearly all blocking keys belong to a single name, so those are filtered out first, using narrow rows.
    """
    index = _with_blocking_keys(names.spread())
    shared_keys = stage(
        index.groupBy("key")
        .agg(*aliased_columns(is_common="min(xxhash64(name)) != max(xxhash64(name))"))
        .where("is_common")
        .select("key")
    )
    entries = stage(lookup_join(index, shared_keys, "key", "left_semi").distinct())
    return (
        skew_join(entries, entries, ["key", "contact"])
        .where(f"l.name != r.name AND levenshtein(l.name, r.name, {MAX_EDITS}) >= 0")
        .selectExpr("contact", "l.name", "r.name AS wanted")
        .distinct()
        .union(names.frame.select("contact", "name", "name"))
    )


def _with_blocking_keys(names: DataFrame) -> DataFrame:
    """Add blocking keys such that two names within edit distance 2 always share a ``key``.

    A segment shared by many long names is not selective, so those names fall back to deletion variants.
    """
    segments = stage(
        _with_segment_keys(names.where(f"length(name) > {_MAX_DELETION_INDEX_LENGTH}"))
    ).frame
    small_blocks, large_blocks = split_by_group_size(segments, ["key"])
    deletion_index_names = names.where(
        f"length(name) <= {_MAX_DELETION_INDEX_LENGTH + MAX_EDITS}"
    )
    if large_blocks is not None:
        deletion_index_names = deletion_index_names.union(
            stage(large_blocks.select("contact", "name").distinct()).spread()
        )
    return _with_deletion_keys(deletion_index_names).unionByName(small_blocks)


def _with_deletion_keys(names: DataFrame) -> DataFrame:
    """Add symmetric-delete keys: similar names match after deleting up to two characters, i and j, from each.

    A position past the end of the name means no deletion.
    """
    variant = "concat(substr(name, 1, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1))"
    return (
        names.selectExpr("*", "explode(sequence(1, length(name) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, length(name) + 2)) AS j")
        .selectExpr("contact", "name", f"xxhash64(contact, {variant}) AS key")
    )


def _with_segment_keys(names: DataFrame) -> DataFrame:
    """Add segment keys: two edits leave one of a name's three segments intact, shifted by at most two positions.

    Each name therefore gets a key for every substring that could be a segment of a name of equal or
    slightly greater length.
    """
    segment = (
        f"substr(name, cut + shift + 1, (part + 1) * full DIV {MAX_EDITS + 1} - cut)"
    )
    return (
        names.selectExpr(
            "*", f"explode(sequence(length(name), length(name) + {MAX_EDITS})) AS full"
        )
        .selectExpr("*", f"explode(sequence(0, {MAX_EDITS})) AS part")
        .selectExpr("*", f"part * full DIV {MAX_EDITS + 1} AS cut")
        .selectExpr("*", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS shift")
        .where("cut + shift >= 0")
        .selectExpr(
            "contact", "name", f"xxhash64(contact, full, part, {segment}) AS key"
        )
    )
