"""Test that estimates stay within their error bounds relative to the exact results."""

from collections import Counter, defaultdict

from carecensus.plans import estimates
from carecensus.plans import inputs_sql as sql
from tests.support import add_rows, provider, read_rows, rows, run_sql, write_tables


def query_grouped_values(data_dir: str, query: str) -> dict:
    groups = defaultdict(list)
    for key, value in run_sql(data_dir, query)[1]:
        groups[key].append(value)
    return groups


def get_practice_sizes_by_state(data_dir: str) -> dict:
    return query_grouped_values(
        data_dir, f"SELECT state, practice_size FROM {sql.PRACTICES}"
    )


def assert_quantiles(result_df, groups: dict, probabilities: tuple, tolerance: float):
    actual = rows(result_df)
    assert Counter(row[0] for row in actual) == Counter(groups.keys())
    for key, count, *quantiles in actual:
        values = groups[key]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + tolerance) * count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - tolerance) * count
            )


def assert_practice_counts(result_df, data_dir: str):
    groups = {
        ("state", state): sizes
        for state, sizes in get_practice_sizes_by_state(data_dir).items()
    }
    if groups:
        groups["total", None] = sum(groups.values(), [])
    actual = rows(result_df)
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for grain, state, physician_count, estimate in actual:
        sizes = groups[grain, state]
        assert physician_count == sum(sizes)
        assert abs(estimate - len(sizes)) <= max(2, 0.05 * len(sizes))


def assert_heavy_hitter_practices(spark, data_dir: str):
    sizes = {
        row[:6]: row[6]
        for row in run_sql(data_dir, f"SELECT * FROM {sql.PRACTICES}")[1]
    }
    total = sum(sizes.values())
    actual = {
        row[:6]: row[6]
        for row in rows(estimates.approx_crowded_practices(spark, data_dir))
    }
    assert {
        address for address, size in sizes.items() if size >= 0.002 * total
    } <= actual.keys()
    for address, estimate in actual.items():
        assert sizes[address] >= 0.001 * total >= abs(estimate - sizes[address])


def test_practice_counts(spark, any_dir):
    assert_practice_counts(estimates.approx_practice_counts(spark, any_dir), any_dir)


def test_delivery_sketches_merge_idempotently(spark, sample_dir, tmp_path):
    registry = read_rows(sample_dir, "providers")
    for offset, delivery in enumerate(("may", "june")):
        write_tables(tmp_path / delivery, providers=registry[offset::2])
    for delivery in ("may", "june", "june"):
        options = {"output_dir": str(tmp_path / "out"), "delivery": delivery}
        merged_df = estimates.approx_practice_counts(
            spark, str(tmp_path / delivery), **options
        )
    assert_practice_counts(merged_df, sample_dir)


def test_practice_size_quantiles(spark, any_dir):
    result_df = estimates.approx_practice_size_quantiles(spark, any_dir)
    assert_quantiles(
        result_df, get_practice_sizes_by_state(any_dir), (0.5, 0.9, 0.99), 0.002
    )


def test_tenure_quantiles(spark, any_dir):
    tenures = query_grouped_values(
        any_dir,
        f"""SELECT classification, DATE '2017-05-07' - {sql.parse_date("enumeration_date")} AS tenure
            FROM {sql.NON_NULL_CLASSIFICATIONS} JOIN providers USING (npi) WHERE tenure >= 0""",
    )
    result_df = estimates.approx_tenure_quantiles(spark, any_dir)
    assert_quantiles(result_df, tenures, (0.1, 0.5, 0.9), 0.01)


def test_heavy_hitter_practices(spark, any_dir):
    assert_heavy_hitter_practices(spark, any_dir)


def test_heavy_hitter_practices_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    streets = [f"{size} BUSY ST" for size in (95, 150, 205, 5_000) for _ in range(size)]
    streets += [f"{number} QUIET ST" for number in range(100_000 - len(streets))]
    registry = [
        provider(n, "207R", address_line1=street) for n, street in enumerate(streets)
    ]
    for offset in range(4):
        add_rows(tmp_path, "providers", registry[offset::4])
    assert_heavy_hitter_practices(spark, write_tables(tmp_path))
