from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from costloom.functions.money import safe_ratio, rounded_quotient
from costloom.operators.pricing import SurgeConfig, adjust_cost, price_usage
from costloom.schemas import REPORTED_COST, TOTAL_COST, USAGE_LINES
from tests.rows import frame, make_line_item, values

AMOUNTS = st.decimals(-(10**15), 10**15, places=6)
PAIR_SCHEMA = "a decimal(28,6), b decimal(28,6)"


def round_half_away_from_zero(quotient: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(int(abs(quotient) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if quotient >= 0 else -magnitude


@pytest.mark.parametrize("result", [REPORTED_COST, TOTAL_COST])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=50, max_size=100))
@example(
    pairs=[
        (Decimal("17049.999999"), Decimal(10000)),
        (Decimal(-1), Decimal(8)),
        (Decimal(1), Decimal(0)),
    ]
)
def test_quotient_is_rounded_only_once(spark, result, pairs):
    df = spark.createDataFrame(pairs, PAIR_SCHEMA).select(
        "*", rounded_quotient(col("a"), col("b"), result)
    )
    for a, b, quotient in df.collect():
        assert quotient == (
            round_half_away_from_zero(Fraction(a) / Fraction(b), result.scale)
            if b
            else None
        )


def test_safe_ratio_is_identical_for_proportional_amounts(spark):
    pairs = [(Decimal("0.3") * n, Decimal("0.1") * n) for n in range(1, 50)]
    assert set(
        values(
            spark.createDataFrame(pairs, PAIR_SCHEMA).select(
                safe_ratio(col("a"), col("b"))
            )
        )
    ) == {3.0}


def test_price_usage_applies_custom_rates(spark):
    usage = frame(
        spark,
        [
            {"usage_type": usage_type, "usage_qty": Decimal(10)}
            for usage_type in ("gpu", "GPU", None)
        ],
        USAGE_LINES,
    )
    priced_df = price_usage(
        usage, rates={"gpu": Decimal("2.5")}, default_rate=Decimal("0.00000005")
    )
    assert values(priced_df, "cost_usd") == [
        25,
        Decimal("0.000001"),
        Decimal("0.000001"),
    ]


def test_surge_applies_configured_percentage_and_multiplier_range(spark):
    lines = frame(
        spark,
        [
            make_line_item(0, 1, env="dev", service="s3", resource_id=f"res-{n}")
            for n in range(2000)
        ],
    )
    surge = SurgeConfig(
        env="dev", services=("s3",), percent=50, min_multiplier=2, max_multiplier=4
    )
    multipliers = values(adjust_cost(lines, surge), "multiplier")
    assert set(multipliers) == {1, 2, 3, 4}
    assert 900 < multipliers.count(1) < 1100
    assert sorted(
        values(adjust_cost(lines.repartition(5), surge), "multiplier")
    ) == sorted(multipliers)
