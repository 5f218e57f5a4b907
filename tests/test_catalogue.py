"""Catalogue reports against their SQL statements."""

import pytest

from tests.compare import assert_same
from vitrina.plans import catalogue as c

CASES = [
    (c.run_artist_card, c.ARTIST_CARD_SQL),
    (c.run_artwork_history, c.ARTWORK_HISTORY_SQL),
    (c.run_featured_itinerary, c.FEATURED_ITINERARY_SQL),
    (c.run_artwork_current_card, c.ARTWORK_CURRENT_CARD_SQL),
    (c.run_room_tour, c.ROOM_TOUR_SQL),
    (c.run_current_featured, c.CURRENT_FEATURED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, duck, job, sql):
    assert_same(job(spark, table_dir), duck, sql)
