"""Test redelivery detection against stored records, where each batch shuffles only the likely matches."""

from datetime import date, datetime

import pytest

from lapsecast.operators import joins
from lapsecast.streaming.monitoring import stream_daily_type_volume
from tests.helpers import assert_rows_approx_equal, write_table


def test_duplicates_are_stored_once_per_batch_and_on_time_delivery_retracts_late_count(
    spark, tmp_path
):
    # Synthetic transaction.
    day = date(2024, 2, 1)
    transaction = ("a", None, datetime(2024, 2, 1, 12), None, 5.0)

    def ingest_batch(part, *file_dates):
        write_table(
            tmp_path,
            "wallet_txns",
            [(*transaction, file_date) for file_date in file_dates],
            part,
        )
        return stream_daily_type_volume(spark, str(tmp_path), str(tmp_path / "work"))

    assert_rows_approx_equal(
        ingest_batch("late", date(2024, 3, 1)), [(day, "missing", 1, 0, 1, 5.0)]
    )
    assert_rows_approx_equal(
        ingest_batch("punctual", day, day), [(day, "missing", 1, 2, 0, 5.0)]
    )
    assert_rows_approx_equal(
        ingest_batch("again", day), [(day, "missing", 1, 3, 0, 5.0)]
    )
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("work/sightings/data/*/part=*"))
        ).count()
        == 3
    )
    assert not (tmp_path / "work/daily_volume/checkpoint/state").exists()


@pytest.mark.parametrize(
    ("words", "most_flagged"), [(1, 10_000), (joins.FILTER_WORDS, 110)]
)
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS k")
    flagged = (
        joins.flag_possible_matches(df, df.filter("id < 100").select("k"), "hit")
        .filter("hit")
        .collect()
    )
    assert {row.id for row in flagged} >= set(range(100))
    assert len(flagged) <= most_flagged
