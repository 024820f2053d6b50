"""Test skewed inputs where enumerating pairs or paths would take hours. Expected results are derived by hand."""

import random
import string
from pathlib import Path

from claimweave import Dataset, Warehouse
from claimweave.plans import contact_graph, identities, link_networks, rule_index
from claimweave.sources.workspace import get_app_checkpoint_dir
from tests import samples
from tests.compare import assert_same_rows


def test_exposure_handles_many_roots_sharing_two_hubs(spark, tmp_path):
    count, groups = 10_000, ("root", "a", "b")
    claims = [
        samples.make_linked_claim(f"{group}{n}", 1.0, group == "root")
        for group in groups
        for n in range(count)
    ]
    links = [
        (f"{hub}0", f"{group}{n}")
        for hub in "ab"
        for group in ("root", hub)
        for n in range(count)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"claims": claims, "claim_relationships": samples.make_links(links)}
    )
    exposure_df = link_networks.fraud_network_exposure(spark, data_dir, max_depth=3)
    assert_same_rows(
        exposure_df,
        [(f"root{n}", 3 * count, 3.0 * count, count, 2) for n in range(count)],
    )


def test_contact_graph_traverses_skewed_address_without_enumerating_pairs(
    spark, folders
):
    """Of 100,000 policyholders at a placeholder address, 10% each share a phone with one at a unique address."""
    num_shared, num_unique = 100_000, 10_000
    holders_df = spark.range(num_shared + num_unique).selectExpr(
        "*", "string(id) AS policyholder_id"
    )
    contact_exprs = (
        f"IF(id < {num_shared}, 'UNKNOWN', string(id)) AS address",
        f"string(id % {num_shared}) AS phone",
    )
    claims_df = holders_df.selectExpr(
        "*", "'C' || id AS claim_id", "20000D AS claim_amount", "id = 0 AS is_fraud"
    )
    dataset = Dataset.from_folder(spark, folders["empty"]).with_table(
        "claims", claims_df
    )
    output = Warehouse(spark)
    sizes_df = contact_graph.build_contact_graph(
        spark,
        dataset.with_table("policyholders", holders_df.selectExpr("*", *contact_exprs)),
        output=output,
    )
    network_totals = num_shared + num_unique, 1, 20_000.0 * (num_shared + num_unique)
    assert_same_rows(
        sizes_df.groupBy(sizes_df.columns[1:]).count(),
        [
            (
                num_shared - 1,
                0,
                num_shared - 1,
                *network_totals,
                2,
                num_shared - num_unique,
            ),
            (num_shared - 1, 1, num_shared, *network_totals, 2, num_unique),
            (0, 1, 1, *network_totals, 3, num_unique),
        ],
    )
    assert output.read(contact_graph.ARCS).count() == 2 * (1 + 3 * num_unique)

    contact_graph.ContactGraph(output).install()
    session = spark.newSession()
    session.sql(f"USE {output.schema}")
    depth_counts_df = session.sql(
        f"SELECT depth, count(*) FROM contact_graph_network('C{num_shared}') GROUP BY depth"
    )
    assert_same_rows(
        depth_counts_df, [(0, 1), (1, 1), (2, num_shared - 1), (3, num_unique - 1)]
    )


def test_rule_index_has_one_range_per_claim_for_skewed_adjuster_and_date(
    spark, folders
):
    count = 60_000
    column_exprs = (
        "'Auto' AS claim_type",
        "date'2025-03-01' AS claim_date",
        "'J1' AS adjuster_id",
    )
    claims_df = spark.range(count).selectExpr(
        "string(id) AS claim_id", "1000D + id / 1000 AS claim_amount", *column_exprs
    )
    dataset = Dataset.from_folder(spark, folders["empty"]).with_table(
        "claims", claims_df
    )
    index_df = rule_index.build_rule_index(spark, dataset)
    assert_same_rows(
        index_df.groupBy(index_df.columns[3:]).count(),
        [([1], [count], count - 1, 2 * count)],
    )


def test_name_matching_handles_thousands_of_long_names_at_one_address(spark, tmp_path):
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_lowercase, k=90)) for _ in range(5_000)]
    names += [
        names[0][2:],
        f"x{names[1][:45]}{names[1][46:]}",
        f"{names[2][:40]}0{names[2][41:-1]}0",
        names[3][3:],
    ]
    holders = [
        {"policyholder_id": f"H{n:04d}", "name": name, "address": "UNKNOWN"}
        for n, name in enumerate(names)
    ]
    matches_df = identities.similar_name_identities(
        spark, samples.write_tables(tmp_path, {"policyholders": holders})
    )
    assert_same_rows(matches_df, [(f"H000{n}", f"H500{n}", 2) for n in range(3)])
