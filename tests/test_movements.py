"""Movement and portfolio analyses against their SQL statements."""

import pytest

from tests.compare import assert_same
from vitrina.plans import movements as m

CASES = [
    (m.run_rooms_with_several_featured, m.ROOMS_WITH_SEVERAL_FEATURED_SQL),
    (m.run_artwork_transfer_flows, m.ARTWORK_TRANSFER_FLOWS_SQL),
    (m.run_artwork_value_changes, m.ARTWORK_VALUE_CHANGES_SQL),
    (m.run_acquisitions_per_year, m.ACQUISITIONS_PER_YEAR_SQL),
    (m.run_acquisition_mix, m.ACQUISITION_MIX_SQL),
    (m.run_staff_movement_load, m.STAFF_MOVEMENT_LOAD_SQL),
    (m.run_current_movement_per_artwork, m.CURRENT_MOVEMENT_PER_ARTWORK_SQL),
    (m.run_movements_as_of, m.MOVEMENTS_AS_OF_SQL),
    (m.run_room_occupancy_as_of, m.ROOM_OCCUPANCY_AS_OF_SQL),
    (m.run_artwork_stay_lengths, m.ARTWORK_STAY_LENGTHS_SQL),
    (m.run_collection_value_by_museum, m.COLLECTION_VALUE_BY_MUSEUM_SQL),
    (m.run_artist_portfolio, m.ARTIST_PORTFOLIO_SQL),
    (m.run_artworks_without_artist, m.ARTWORKS_WITHOUT_ARTIST_SQL),
    (m.run_artists_without_artworks, m.ARTISTS_WITHOUT_ARTWORKS_SQL),
    (m.run_artist_museum_presence, m.ARTIST_MUSEUM_PRESENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, duck, job, sql):
    assert_same(job(spark, table_dir), duck, sql)
