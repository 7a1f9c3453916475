"""The normalize job against reference SQL, on the generated and the odd tables."""

from __future__ import annotations

import pytest

from playcat.plans import normalize as nz
from playcat.session import scratch_path
from tests.conftest import assert_same_rows, duck

def manifest(spark, tables_dir):
    """Rows that a run over all landed documents wrote, by file."""
    return nz.run_normalize(nz.read_landed(spark, f"{tables_dir}/playlist_docs.parquet"), scratch_path(spark, "normalize"), "full")


CASES = [
    (nz.normalize_albums, nz.NORMALIZED_ALBUMS_SQL),
    (nz.normalize_artists, nz.NORMALIZED_ARTISTS_SQL),
    (nz.normalize_songs, nz.NORMALIZED_SONGS_SQL),
    (manifest, nz.DOCUMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_normalize_matches_sql(spark, data_root, sf, job, sql):
    got = job(spark, str(data_root / sf))
    con = duck(data_root / sf, ["playlist_docs"])
    assert_same_rows(got, con.sql(sql))
