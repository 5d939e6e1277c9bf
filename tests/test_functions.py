import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsecast.functions.days import DayBitmap, full_days_before
from lapsecast.functions.numbers import (
    normal_cdf,
    normal_hazard,
    numeric_array_literal,
    quantize_up,
)
from lapsecast.functions.survival import (
    composite_score,
    enforce_monotonic_survival,
    lognormal_survival,
)
from lapsecast.functions.text import (
    make_unique_slugs,
    parse_amount,
    slugify,
    slugify_value,
)
from lapsecast.settings import STUDY, Study
from lapsecast.sources.tables import create_literal_df


def evaluate_expression(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_literal_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_windows_end_on_cutoff_date():
    starts = [f"{STUDY.window(days).first:%m-%d}" for days in STUDY.windows]
    assert starts == ["03-31", "03-29", "03-25", "03-18", "03-02", "02-01", "01-02"]
    assert (STUDY.history.first, STUDY.span.last) == (
        date(2024, 1, 1),
        date(2024, 6, 30),
    )


def test_study_round_trips_and_rejects_windows_longer_than_history():
    assert Study.from_document(STUDY.moved(3).to_document()) == STUDY.moved(3)
    with pytest.raises(ValueError, match="must fit"):
        Study(history_days=60)


def test_full_days_before_counts_whole_days_to_end_of_cutoff_date(spark):
    timestamps = [
        datetime(2024, 3, 31, 10),
        datetime(2024, 3, 30, 12),
        datetime(2024, 3, 30),
        datetime(2024, 3, 1),
        None,
    ]
    assert evaluate_expression(
        spark, full_days_before(F.col("x"), STUDY.cutoff), timestamps, "timestamp_ntz"
    ) == [0, 0, 1, 30, None]


def test_day_bitmap_preserves_dates_across_word_boundaries(spark):
    bitmap = DayBitmap(STUDY.span)
    dates = [
        STUDY.span.first + timedelta(days=n)
        for n in (0, 61, 62, 63, 64, 90, 91, 125, 126, 181)
    ]
    bitmap_df = create_literal_df(spark, zip(dates * 2), "day date").agg(
        *bitmap.collect("day")
    )
    assert tuple(
        bitmap_df.select(
            bitmap.dates(), bitmap.count(), bitmap.count(STUDY.window(30))
        ).first()
    ) == (dates, 10, 5)


def test_slugify_matches_between_spark_and_python(spark):
    texts = [
        "Cash-In",
        "Cash - In!",
        "4-NOT SPECIFIED",
        "Dépôt Épargne",
        "Gift 🎁 card",
        "送金",
        "½ off",
        "__",
        "",
    ]
    expected = [
        "cash_in",
        "cash___in",
        "4_not_specified",
        "dépôt_épargne",
        "gift___card",
        "送金",
        "½_off",
        "",
        "",
    ]
    assert (
        evaluate_expression(spark, slugify(F.col("x")), texts, "string")
        == [slugify_value(text) for text in texts]
        == expected
    )


def test_slug_suffixes_do_not_collide_with_existing_slugs():
    assert make_unique_slugs(["P2P", "p2p", "p2p 2"]) == ["p2p", "p2p_3", "p2p_2"]


@given(st.lists(st.text("aA_2 ıiſs", max_size=3)))
def test_slugs_are_unique_ignoring_case(texts):
    assert len({slug.upper() for slug in make_unique_slugs(texts)}) == len(texts)


def test_parse_amount_returns_null_on_double_overflow(spark):
    assert evaluate_expression(
        spark, parse_amount(F.col("x")), ["9" * 400, "-007.50"], "string"
    ) == [None, -7.5]


def test_normal_cdf_and_hazard_match_erfc_in_both_tails(spark):
    points = np.linspace(-30, 30, 601)
    expected_cdf = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in points])
    actual_cdf = evaluate_expression(
        spark, normal_cdf(F.col("x")), points.tolist(), "double"
    )
    np.testing.assert_allclose(actual_cdf, expected_cdf, rtol=0, atol=1e-15)
    np.testing.assert_allclose(actual_cdf, expected_cdf, rtol=1e-7)
    density = np.exp(-(points**2) / 2) / math.sqrt(2 * math.pi)
    np.testing.assert_allclose(
        normal_hazard(points), density / expected_cdf[::-1], rtol=1e-7
    )
    assert evaluate_expression(
        spark, normal_cdf(F.col("x")), [-1e38, 1e38], "double"
    ) == [0, 1]


def test_lognormal_survival_with_sixty_day_median(spark):
    curve = F.array(*(lognormal_survival(F.col("x"), day) for day in (30, 60, 90)))
    assert evaluate_expression(spark, curve, [math.log(60)], "double")[
        0
    ] == pytest.approx([0.718241, 0.5, 0.367724], abs=1e-6)


def test_survival_curves_are_clipped_and_non_increasing(spark):
    curve = F.array(*enforce_monotonic_survival([F.col("x")[n] for n in range(3)]))
    actual = evaluate_expression(
        spark, curve, [[1.2, 0.7, 0.8], [0.5, 0.9, -0.1]], "array<double>"
    )
    assert actual == [[1, 0.7, 0.7], [0.5, 0.5, 0]]


def test_composite_score_clips_components_at_zero(spark):
    cases = [[0.75, 0.02], [0.4, 0.08], [None, 0.02]]
    actual = evaluate_expression(
        spark, composite_score(F.col("x")[0], F.col("x")[1]), cases, "array<double>"
    )
    assert actual == [pytest.approx(38), 0, None]


def test_quantize_up_rounds_up_and_preserves_small_integers(spark):
    values = [0.0, 1e-9, 1.0, 91.0, 511.0, 513.0, -513.0, 0.1]
    assert evaluate_expression(spark, quantize_up(F.col("x"), 8), values, "double") == [
        0,
        0,
        1,
        91,
        511,
        514,
        -512,
        410 / 4096,
    ]


def test_numeric_array_literal_preserves_full_precision(spark):
    values = [0.1 + 0.2, 1e-300, -math.inf, math.inf]
    assert tuple(
        spark.range(1)
        .select(numeric_array_literal(values), numeric_array_literal([]))
        .first()
    ) == (values, [])
