"""Check that the rule index is written without shuffling its ranges."""

from claimweave import Dataset, limits
from claimweave.plans import rule_index
from tests.volume import shuffle_meter


def test_claims_with_daily_ranges_are_shuffled_as_narrow_rows(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(limits, "SWEEP_ROWS", 4_000)
    count, days = 20_000, 100
    column_exprs = (
        "'Auto' AS claim_type",
        f"date_add(date'2025-01-01', int(id % {days})) AS claim_date",
    )
    claims_df = spark.range(count).selectExpr(
        "string(id) AS claim_id", "100D + id AS claim_amount", *column_exprs
    )
    claims_df = claims_df.selectExpr("*", "string(NULL) AS adjuster_id")
    dataset = Dataset.from_folder(spark, folders["empty"]).with_table(
        "claims", claims_df
    )
    with shuffle_meter(spark) as shuffle_metrics:
        index_df = rule_index.build_rule_index(spark, dataset)
    assert 0 < shuffle_metrics.bytes < 400 * count
    assert index_df.count() == count
    for row in index_df.where("claim_position % 499 = 1").collect():
        src = int(row.claim_id)
        neighbours = [
            n
            for n in range(count)
            if abs(n % days - src % days) < 30 and abs(n - src) < (100 + src) * 0.3
        ]
        positions = [
            pos
            for start, end in zip(row.range_starts, row.range_ends)
            for pos in range(start, end + 1)
        ]
        assert positions == sorted(
            n % days * (count // days) + n // days + 1 for n in neighbours
        )
