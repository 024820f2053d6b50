"""Small synthetic datasets for the tests. All people, addresses and claims are fictional."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimweave.sources.schemas import SCHEMAS

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
START_DATE = date(2025, 3, 1)
START_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table, writing missing columns as null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def build_boundary_example() -> Tables:
    """Build nine claims whose relationships fall on the matching rules' boundaries."""
    holders = [
        ("H1", "A", "p1"),
        ("H2", "A", "p2"),
        ("H3", "B", "p2"),
        ("H4", "B", "p4"),
    ]
    holders += [("H5", None, None), ("H6", "C", "p6"), ("H7", "C", "p6")]
    claims = [
        ("C1", "H1", "Auto", date(2024, 1, 1), 20000.0, True, "J1"),
        ("C2", "H2", "Auto", date(2024, 1, 30), 26000.0, False, "J2"),
        ("C3", "H2", "Home", date(2024, 3, 30), 15000.0, False, "J1"),
        ("C4", "H3", "Auto", date(2024, 6, 1), 40000.0, True, "J3"),
        ("C5", "H4", "Home", date(2024, 6, 1), 16000.0, False, "J4"),
        ("C6", "H5", "Health", date(2024, 1, 15), 50000.0, True, None),
        ("C7", "H6", "Auto", date(2024, 1, 31), 20000.0, False, "J1"),
        ("C8", "H7", "Property", date(2024, 3, 31), 18000.0, True, "J1"),
        ("C9", "H1", "Liability", date(2023, 1, 1), 30000.0, False, "J5"),
    ]
    columns = (
        "claim_id",
        "policyholder_id",
        "claim_type",
        "claim_date",
        "claim_amount",
        "is_fraud",
        "adjuster_id",
    )
    links = [
        ("C1", "C2"),
        ("C2", "C3"),
        ("C3", "C1"),
        ("C4", "C3"),
        ("C4", "C5"),
        ("C2", "C1"),
        ("C5", "gone"),
    ]
    return {
        "policyholders": [
            dict(zip(("policyholder_id", "address", "phone"), holder))
            for holder in holders
        ],
        "claims": [dict(zip(columns, claim)) for claim in [*claims, claims[1]]],
        "adjusters": [{"adjuster_id": "J1", "name": "Desk one"}, {"adjuster_id": "J2"}],
        "claim_relationships": [_make_link(src, dst, 0) for src, dst in links],
    }


def awkward(seed: int = 7) -> Tables:
    """Generate an edge-case dataset with skewed keys, nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    holders = _generate_edge_case_policyholders(rng)
    holder_ids = [holder["policyholder_id"] for holder in holders]
    claims = _generate_edge_case_claims(rng, holder_ids)
    claim_ids = [claim["claim_id"] for claim in claims]
    tables = {
        "claims": claims + [claims[5]] * 150,
        "claim_relationships": _generate_edge_case_links(rng, claim_ids),
        "holder_ties": [
            {
                "policyholder_id_1": rng.choice(holder_ids[40:]),
                "policyholder_id_2": rng.choice([*holder_ids[60:], "gone"]),
            }
            for _ in range(12)
        ],
        "claim_services": [
            {
                "service_id": i,
                "claim_id": _skewed_choice(rng, [*claim_ids[:150], "gone"]),
                "provider_id": _skewed_choice(
                    rng, ["P0", "P1", "P2", "P3", "gone", None]
                ),
                "service_date": _maybe_null(
                    rng,
                    START_DATE
                    + timedelta(rng.choice([0, 1, 89, 90, 91, 179, 180, 400])),
                ),
                "billed_amount": _maybe_null(rng, rng.uniform(-50, 900)),
            }
            for i in range(200)
        ],
        "claim_alerts": [
            {
                "alert_id": i,
                "claim_id": _skewed_choice(rng, [*claim_ids[:60], "gone", None]),
                "alert_source": rng.choice(["model", "rule", "", None]),
                "raised_at": START_TIMESTAMP
                + timedelta(
                    hours=12 * rng.randrange(150),
                    microseconds=rng.choice([0, 0, 0, -1]),
                ),
                "received_at": START_TIMESTAMP,
            }
            for i in range(200)
        ],
        "claim_updates": _generate_edge_case_updates(rng, claim_ids),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables | {
        "policyholders": holders,
        "adjusters": [
            {
                "adjuster_id": f"J{n}",
                "name": "Desk",
                "department": _maybe_null(rng, "Auto"),
                "is_siu_member": n % 2 == 0,
            }
            for n in range(45)
        ],
        "service_providers": [
            {"provider_id": f"P{n}", "provider_type": _maybe_null(rng, "attorney")}
            for n in range(5)
        ],
    }


def endless() -> Tables:
    """Build four two-hub fraud networks with non-finite amounts: +inf, -inf, NaN, and both infinities."""
    claims, links = [], []
    for group, non_finite_amounts in enumerate(
        ([math.inf], [-math.inf], [math.nan], [math.inf, -math.inf])
    ):
        claim_ids = [f"C{group}-{i}" for i in range(14)]
        amounts = [100.0, 200.0, *non_finite_amounts, *[50.0] * 11]
        shared_fields = {"policyholder_id": f"H{group}", "claim_type": f"T{group}"}
        claims += [
            make_linked_claim(claim_id, amount, i % 2 == 0) | shared_fields
            for i, (claim_id, amount) in enumerate(zip(claim_ids, amounts))
        ]
        links += [(hub, leaf) for hub in claim_ids[:2] for leaf in claim_ids[2:]]
    # Same claim type, but disconnected from the claims with non-finite amounts.
    disconnected_fields = {"policyholder_id": "H9", "claim_type": "T0"}
    claims += [
        make_linked_claim(f"far-{i}", 900.0, True) | disconnected_fields for i in (1, 2)
    ]
    holders = [
        {"policyholder_id": f"H{i}", "address": f"{i} Far Rd"} for i in range(10)
    ]
    return {
        "claims": claims,
        "policyholders": holders,
        "claim_relationships": make_links(links),
    }


def make_linked_claim(claim_id: str, amount: float, is_fraud: bool) -> dict:
    """Build a claim with only the columns needed to traverse stored links."""
    defaults = {
        "claim_type": "Auto",
        "claim_date": START_DATE,
        "claim_status": "Pending",
    }
    return defaults | {
        "claim_id": claim_id,
        "claim_amount": amount,
        "is_fraud": is_fraud,
    }


def make_links(pairs: Iterable[tuple[str, str]]) -> list[dict]:
    return [_make_link(src, dst, 0) for src, dst in pairs]


def _generate_edge_case_policyholders(rng: random.Random) -> list[dict]:
    def add_typos(name: str) -> str:
        chars = list(name)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "É", "😀"])
        return "".join(chars)

    placeholder_contacts = [
        ("UNKNOWN", rng.choice(["000-000", "000-000", "555-1", None, f"7{n}"]))
        for n in range(30)
    ]
    chain = [(f"{n // 2} Chain Rd", f"8{(n + 1) // 2}") for n in range(14)]
    cycle = [(f"{n // 2} Loop Rd", f"9{(n + 1) // 2 % 3}") for n in range(6)]
    cycle += [("0 Loop Rd", "83"), ("5 Chain Rd", "85")]
    dirty_contacts = [("", None), ("", ""), (None, ""), (None, None), (None, None)]
    dirty_contacts += [("1 ELM  St", "(555) 1"), ("1 elm\tst ", None)]
    random_contacts = [
        (
            f"{rng.randrange(22)} Oak St",
            rng.choice([f"6{rng.randrange(22)}"] * 9 + ["000-000"]),
        )
        for _ in range(36)
    ]
    names = ["Ana Bell", " ana bell ", "Jo", "Wilhelmina Farrow", "Long " * 13]
    return [
        {
            "policyholder_id": f"H{i}",
            "name": _maybe_null(rng, add_typos(rng.choice(names))),
            "age": _maybe_null(rng, rng.randrange(18, 90)),
            "address": address,
            "city": rng.choice(["Ashby", "Brook", None]),
            "state": rng.choice(["QA", "QB", None]),
            "phone": phone,
            "policy_start_date": _maybe_null(
                rng, START_DATE - timedelta(rng.choice([-30, 0, 89, 90, 364, 365]))
            ),
            "is_fraud_ring_member": _maybe_null(rng, rng.random() < 0.2),
        }
        for i, (address, phone) in enumerate(
            placeholder_contacts + chain + cycle + dirty_contacts + random_contacts
        )
    ]


def _generate_edge_case_claims(rng: random.Random, holder_ids: list[str]) -> list[dict]:
    boundary_amounts = [
        700.0,
        1000.0,
        1300.0,
        1000.1,
        700.07,
        1300.13,
        math.nextafter(700, 1e3),
        math.nextafter(1300, 0),
    ]
    special_amounts = [
        None,
        0.0,
        -20.0,
        10000.0,
        15000.0,
        15000.01,
        20000.0,
        26000.0,
        30000.0,
        50000.0,
        60000.0,
        60000.0,
    ]
    claims = []
    for i in range(330):
        claim_date = START_DATE + timedelta(
            rng.choice(
                [0, 29, 30, 89, 90, 150, rng.randrange(160), rng.randrange(250, 280)]
            )
        )
        claims.append(
            {
                "claim_id": f"C{i - 1}-R1" if i % 20 == 1 else f"C{i}",
                "policyholder_id": _skewed_choice(
                    rng, [*holder_ids, "gone", None, None]
                ),
                "claim_type": rng.choice(["Auto", "Auto", "Auto", "Home", "auto "]),
                "claim_date": claim_date,
                "incident_date": _maybe_null(
                    rng, claim_date - timedelta(rng.choice([-1, 0, 29, 30, 59, 60]))
                ),
                "claim_amount": rng.choice(
                    [
                        rng.choice(boundary_amounts),
                        rng.choice(special_amounts),
                        round(rng.lognormvariate(7, 1), 2),
                    ]
                ),
                "claim_status": rng.choice(
                    ["Pending", "Under Review", "pending", "Denied", None]
                ),
                "description": _maybe_null(rng, 'A "made-up"\nlöss'),
                "is_fraud": _maybe_null(rng, rng.random() < 0.3),
                "adjuster_id": _skewed_choice(
                    rng, [*(f"J{n}" for n in range(40)), "gone", None, None, None]
                ),
                "processing_days": _maybe_null(rng, rng.randrange(90)),
            }
        )
    outlier = {
        "claim_type": "Health",
        "claim_date": date(1969, 12, 30),
        "policyholder_id": "H55",
        "is_fraud": False,
    }
    return claims + [
        outlier | {"claim_id": "not a number", "claim_amount": math.nan},
        outlier | {"claim_id": "endless", "claim_amount": math.inf},
        outlier | {"claim_id": "alone", "claim_amount": 12.0, "is_fraud": True},
    ]


def _generate_edge_case_links(rng: random.Random, ids: list[str]) -> list[dict]:
    star = [(ids[0], leaf) for leaf in ids[1:70]] + [
        (ids[70], leaf) for leaf in ids[65:80]
    ]
    tail = list(pairwise(ids[79:95])) + [(ids[3], ids[4]), (ids[4], ids[84])]
    chain = list(pairwise(ids[100:112]))
    cliques = [
        *combinations(ids[120:126], 2),
        *combinations(ids[125:129], 2),
        *combinations(ids[130:133], 2),
    ]
    random_pairs = [tuple(rng.sample(ids[140:260], 2)) for _ in range(55)]
    invalid_pairs = [
        (ids[9], ids[9]),
        (None, ids[300]),
        (ids[301], None),
        (ids[302], "gone"),
        ("gone", ids[303]),
    ]
    pairs = star + tail + chain + cliques + random_pairs + invalid_pairs
    pairs += [(dst, src) for src, dst in rng.sample(pairs, 20)]
    return [_make_link(src, dst, rng.randrange(500)) for src, dst in pairs]


def _generate_edge_case_updates(rng: random.Random, ids: list[str]) -> list[dict]:
    # Some dates and amounts are intentionally malformed.
    raw_dates = ["2025-03-14", " 2024-02-29 ", "0001-01-01"] * 5 + [
        None,
        "",
        "2025-02-30",
        "03/14/2025",
        "20250314",
    ]
    raw_dates += ["2025-3-4", "2025-03-14\n", "0000-01-01"]
    raw_amounts = ["12", " -3.50 ", "007", "20000", "26000.00"] * 3
    raw_amounts += [
        None,
        " ",
        "1,200.50",
        "$80.00",
        "NaN",
        "1e3",
        "1.",
        ".5",
        "١٢",
        "5\n",
    ]
    return [
        {
            "update_id": i,
            "sent_at": START_TIMESTAMP + timedelta(hours=rng.randrange(6)),
            "claim_id": _skewed_choice(
                rng, [*ids[:20], f" {ids[0]} ", "new", "", " ", None]
            ),
            "policyholder_id": _maybe_null(rng, "H3"),
            "claim_type": rng.choice(["Auto", " Home "] * 4 + ["auto", "Pet", None]),
            "claim_date": rng.choice(raw_dates),
            "incident_date": rng.choice(raw_dates),
            "claim_amount": rng.choice(raw_amounts),
            "claim_status": rng.choice(["Approved", " Denied", None]),
            "is_fraud": _maybe_null(rng, rng.random() < 0.2),
        }
        for i in range(200)
    ]


def _make_link(src: str | None, dst: str | None, offset_minutes: int) -> dict:
    return {
        "claim_id_1": src,
        "claim_id_2": dst,
        "recorded_at": START_TIMESTAMP + timedelta(minutes=offset_minutes),
    }


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.1 else value
