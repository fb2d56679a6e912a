"""Raw CSV inputs: the panel with slash-dated headers, the feed, the lookup.

All rows are made up for the tests.
"""

import pytest

from countertrends.operators.trends import series_trend
from countertrends.sources import counters as C
from countertrends.sources import panel as P

PANEL_CSV = """state,country,lat,lon,1/30/20,1/31/20,2/1/20,2/2/20,2/3/20
North,Atlantis,0,0,1,3,6,10,15
South,Atlantis,0,0,5,10,8,12,12
,Borduria,0,0,0,0,2,6,14
nan,"Carpa, Upper",0,0,2,4,6,8,10
" ",Dorne*,0,0,0,3,9,18,30
"""

FEED_CSV = """data,stato,ricoverati,deceduti,totale_casi,dimessi_guariti,tamponi,note
2020-12-30T18:00:00,AR1,1,0,0,10,100,
2020-12-31T17:00:00,AR1,1,0,0,14,160,"a note, with a comma
over two lines"
data,stato,ricoverati,deceduti,totale_casi,dimessi_guariti,tamponi,note
2021-01-01T17:00:00,AR1,1,0,0,n/a,200,
"""

REGIONS_CSV = """name,region
Atlantis,East
Borduria ,West
"Carpa, Upper",West
"""


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_panel_csv_with_slash_dates(spark, scratch_dir):
    raw = P.read_panel_csv(spark, _write(scratch_dir, "panel.csv", PANEL_CSV))
    axis = P.date_axis(raw)
    assert axis.first_day.isoformat() == "2020-01-30" and axis.size == 5
    slopes = {(r.state, r.country): r.slope for r in series_trend(P.merge_areas(raw), axis).collect()}
    assert slopes[("carpa upper", "carpa upper")] == pytest.approx(0.0)
    assert slopes[("dorne*", "dorne*")] == pytest.approx(3.0)
    assert slopes[("south", "atlantis")] == pytest.approx(-1.1)
    days = [r.day.isoformat() for r in P.date_axis_table(spark, axis.labels).orderBy("pos").collect()]
    assert days == ["2020-01-30", "2020-01-31", "2020-02-01", "2020-02-02", "2020-02-03"]


def test_panel_csv_rejects_bad_cells(spark, scratch_dir):
    bad = PANEL_CSV + "East,Atlantis,0,0,1,2,x,4,5\n"
    raw = P.read_panel_csv(spark, _write(scratch_dir, "panel.csv", bad))
    with pytest.raises(Exception):
        P.merge_areas(raw).collect()


def test_feed_csv_keeps_quoted_notes_and_drops_header_copies(spark, scratch_dir):
    feed = C.read_feed_csv(spark, _write(scratch_dir, "feed.csv", FEED_CSV))
    assert feed.count() == 4
    loaded = C.load_counters(feed).orderBy("day").collect()
    assert [(r.healed, r.swabs) for r in loaded] == [(10, 100), (14, 160), (0, 200)]
    assert all(r.received_at is not None for r in loaded)
    notes = [r.note for r in C.drop_header_rows(feed).collect() if r.note]
    assert notes == ["a note, with a comma\nover two lines"]


def test_staged_panel_reads_back(spark, scratch_dir):
    raw = P.read_panel_csv(spark, _write(scratch_dir, "panel.csv", PANEL_CSV))
    P.stage_panel_csv(raw, f"{scratch_dir}/staged")
    staged = P.read_panel_csv(spark, f"{scratch_dir}/staged")
    countries = sorted(r.country for r in staged.collect())
    assert "Carpa  Upper" in countries
    assert staged.columns == raw.columns
    axis = P.date_axis(staged)
    before = {(r.state, r.country): r.slope for r in series_trend(P.merge_areas(raw), axis).collect()}
    after = {(r.state, r.country): r.slope for r in series_trend(P.merge_areas(staged), axis).collect()}
    assert before == after
