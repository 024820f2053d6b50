"""Check reports and profiles of the nine-claim example dataset against hand-computed rows."""

from datetime import date

from claimweave.plans import profiles, reports, rings
from tests.compare import assert_same_rows, runs

EXPECTED_REPORT_ROWS = {
    # C2 has a duplicate row, which only the first two reports count.
    reports.dataset_summary: [(7, 2, 10, 4, 40.0, 261_000.0, 128_000.0, 12_800 / 261)],
    reports.fraud_by_type: [
        ("Health", 1, 1, 100.0),
        ("Property", 1, 1, 100.0),
        ("Auto", 5, 2, 40.0),
        ("Home", 2, 0, 0.0),
        ("Liability", 1, 0, 0.0),
    ],
    reports.fraud_by_location: [(None, None, 9, 4, 400 / 9, 400 / 9, 128_000.0)],
    # None of the months are consecutive, so the month-over-month change is always null.
    reports.fraud_trend: [
        (date(2023, 1, 1), 1, 0, 0.0, 0.0, None),
        (date(2024, 1, 1), 4, 2, 50.0, 70_000.0, None),
        (date(2024, 3, 1), 2, 1, 50.0, 18_000.0, None),
        (date(2024, 6, 1), 2, 1, 50.0, 40_000.0, None),
    ],
    reports.shared_contact_fraud_lift: [
        ("address", 3, 1, 100 / 3, 1 / 3),
        ("both", 5, 2, 40.0, 0.4),
        ("none", 1, 1, 100.0, 1.0),
    ],
    profiles.adjuster_fraud_profile: [
        ("J1", None, None, 4, 2, 2, 38_000.0, 50.0, True),
        ("J2", None, None, 1, 0, 0, 0.0, 0.0, False),
    ],
    # J1's two fraud claims are exactly 90 days apart.
    profiles.adjuster_fraud_peaks: [],
    profiles.policyholder_activity: [
        ("H1", 2, 1, 50_000.0, date(2023, 1, 1), date(2024, 1, 1), 1),
        ("H2", 2, 0, 41_000.0, date(2024, 1, 30), date(2024, 3, 30), 1),
        ("H3", 1, 1, 40_000.0, date(2024, 6, 1), date(2024, 6, 1), 3),
        ("H4", 1, 0, 16_000.0, date(2024, 6, 1), date(2024, 6, 1), 3),
        ("H5", 1, 1, 50_000.0, date(2024, 1, 15), date(2024, 1, 15), 3),
        ("H6", 1, 0, 20_000.0, date(2024, 1, 31), date(2024, 1, 31), 3),
        ("H7", 1, 1, 18_000.0, date(2024, 3, 31), date(2024, 3, 31), 3),
    ],
    # At one address, C1 matches C2 on pattern and C3 on adjuster (89 days apart). C7 and C8 also match (60 days apart).
    rings.discover_rings_from_evidence: [
        ("C1", 3, 1, 2, 61_000.0, False),
        ("C7", 2, 1, 2, 38_000.0, False),
    ],
}


@runs(EXPECTED_REPORT_ROWS, "example")
def test_report_matches_expected_rows(job, outcome):
    assert_same_rows(outcome.rows, EXPECTED_REPORT_ROWS[job])
