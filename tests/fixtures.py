"""Small invented tables with known answers (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt

FEED_COLUMNS = ("data", "stato", "ricoverati", "deceduti", "totale_casi", "dimessi_guariti", "tamponi",
                "note", "received_at")
FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS[:-1]) + ", received_at timestamp"


def feed_row(data, area, healed, swabs, received, note=None):
    return (data, area, "1", "0", "0", healed, swabs, note, received)


def counter_edge_feed():
    """One area around a year end: a gap, a bad counter, a fall, repeats and a revision."""
    t = dt.datetime
    rows = [
        feed_row("2020-12-30T18:00:00", "AR1", "10", "100", t(2020, 12, 30, 19)),
        feed_row("2020-12-31T17:00:00", "AR1", "14", "160", t(2020, 12, 31, 18)),
        # an earlier report of the same day, superseded by the later one
        feed_row("2021-01-01T09:00:00", "AR1", "11", "150", t(2021, 1, 1, 10)),
        feed_row("2021-01-01T17:00:00", "AR1", "12", "200", t(2021, 1, 1, 18)),
        feed_row("2021-01-03T17:00:00", "AR1", "20", "300", t(2021, 1, 3, 18), "late, with a comma"),
        feed_row("2021-01-03T17:00:00", "AR1", "20", "300", t(2021, 1, 3, 18), "late, with a comma"),
        feed_row("2021-01-04T17:00:00", "AR1", "n/a", "330", t(2021, 1, 4, 18)),
        feed_row("2021-01-05T17:00:00", "AR1", "26", "400", t(2021, 1, 5, 18)),
        feed_row("2021-02-30T17:00:00", "AR1", "30", "500", t(2021, 3, 2, 18)),
        feed_row("", "AR1", "30", "500", t(2021, 3, 2, 18)),
        FEED_COLUMNS[:-1] + (t(2021, 1, 2, 0),),
    ]
    return rows


PANEL_DAYS = [dt.date(2020, 1, 30) + dt.timedelta(days=i) for i in range(5)]
PANEL_LABELS = [d.strftime("d_%Y_%m_%d") for d in PANEL_DAYS]


def panel_rows():
    """Five areas over a month and week boundary (labels 2020-01-30 .. 2020-02-03)."""
    return [
        ("North", "Atlantis", 0.0, 0.0, 1, 3, 6, 10, 15),
        ("South", "Atlantis", 0.0, 0.0, 5, 10, 8, 12, 12),
        (None, "Borduria", 0.0, 0.0, 0, 0, 2, 6, 14),
        ("nan", "Carpa, Upper", 0.0, 0.0, 2, 4, 6, 8, 10),
        (" ", "Dorne*", 0.0, 0.0, 0, 3, 9, 18, 30),
        # an exact repeat of a row counts once
        ("North", "Atlantis", 0.0, 0.0, 1, 3, 6, 10, 15),
    ]


PANEL_SCHEMA = ("state string, country string, lat double, lon double, "
                + ", ".join(f"{x} bigint" for x in PANEL_LABELS))

REGION_ROWS = [("Atlantis", "East"), ("Borduria ", "West"), ("Carpa Upper", "West"),
               ("Carpa Upper", "West"), ("Dorne", "West")]


def write_tables(spark, folder, panel=None, regions=None, feed=None):
    if panel is not None:
        spark.createDataFrame(panel, PANEL_SCHEMA).coalesce(1).write.parquet(f"{folder}/case_panel.parquet")
    if regions is not None:
        spark.createDataFrame(regions, "name string, region string").coalesce(1).write.parquet(
            f"{folder}/country_continent.parquet")
    if feed is not None:
        spark.createDataFrame(feed, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/counter_feed.parquet")
    return folder
