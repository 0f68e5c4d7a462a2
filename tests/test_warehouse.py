"""Test warehouse loads, updates and exports."""

from datetime import date

import pytest
from starsift.plans.loading import guarded_refresh
from starsift.schemas import BANKS, STAGED_REVIEWS
from tests.support import (
    collect_sorted_rows,
    make_staged_review,
    write_parquet,
    write_tables,
)

KNOWN_BANKS = [(1, "North", "N"), (2, "Crédit/Sud, 100%", "S")]
STORED_ROWS = [
    (4, 1, "old", 5, date(2024, 1, 31), "POSITIVE"),
    (7, 1, "old", 4, date(2024, 2, 1)),
    (9, 2, "high fee", 1, None),
]


@pytest.fixture
def banks(tmp_path):
    return write_parquet(tmp_path / "banks.parquet", BANKS, KNOWN_BANKS)


@pytest.fixture
def mixed_batches(tmp_path):
    rows = [
        make_staged_review(1, 2, "new"),
        make_staged_review(1, 1, "old", rating=2.7),
        make_staged_review(1, 3, None, bank="Other"),
    ]
    rows += [
        make_staged_review(2, 1, "innocent"),
        make_staged_review(2, 2, "six stars", rating=6.0),
    ]
    return [write_parquet(tmp_path / "staged.parquet", STAGED_REVIEWS, rows)]


def test_valid_refresh_replaces_stored_reviews(spark, tmp_path):
    staged_rows = [
        make_staged_review(1, 1, "new"),
        make_staged_review(1, 2, None, bank="Other"),
    ]
    data_dir = write_tables(
        tmp_path,
        banks=KNOWN_BANKS,
        stored_reviews=STORED_ROWS,
        staged_reviews=staged_rows,
    )
    assert collect_sorted_rows(guarded_refresh(spark, data_dir).drop("bank_name")) == [
        (1, "replaced", 2, 1, 0, 1),
        (2, "replaced", 1, 0, 0, 0),
    ]
