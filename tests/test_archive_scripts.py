"""SQL scripts of archives with tables and columns of any name; all contents are made up."""

import os

from test_deliveries import day, frame, packed

from feedloom.plans.export import export_archives

FILES = {
    "stops.txt": 'platform,stop_id,stop_lat,wheelchair_boarding,stop_name\nP1,1,10.50,01,"O\'Hara, ""East"" \\"\n,2,soon,yes,\nshort\n\nP3,3,,,x\n',
    "calendar.txt": "service_id,monday,start_date\nWK,TRUE,20260231\n",
    "stop_times.txt": "trip_id,arrival_time\nT,8:05:00\nT,25:00:00\n",
    "frequencies.txt": "trip_id,monday\nT,TRUE\n",
    "pathways.txt": "pathway_id\n",
    "shapes.txt": "",
    "rider notes.txt": "a\n1\n",
    "notes.txt": "a,b c\n1,2\n",
    "twice.txt": "a,a\n1,2\n",
    "trips.txt": "id,trip_id\n1,2\n",
    "agency.txt": "agency_id\nA\n",
    "old/agency.txt": "agency_id\nB\n",
    "readme.html": "x",
}


def test_scripts_of_any_table(spark, tmp_path):
    out = str(tmp_path / "scripts")
    rows = [(1, "s", day(1), packed(FILES)), (1, "s", day(1), packed(FILES)), (2, "s", day(2), packed(FILES)[:-20]), (3, "s", day(3), packed({"t.txt": "a\n1\n"}))]
    got = {(r.archive_id, r.table, r.chunk): (r.rows, r.text) for r in export_archives(frame(spark, rows), out, rows_per_script=2).collect()}
    insert = "INSERT INTO stops (platform,id,stop_lat,wheelchair_boarding,stop_name) VALUES "
    want = {
        (1, "stops", 0): (2, "USE transit;TRUNCATE TABLE stops;" + insert + "('P1','1','10.50',1,'O''Hara, \"East\" \\\\'),(NULL,'2',NULL,NULL,NULL);"),
        (1, "stops", 1): (1, "USE transit;" + insert + "('P3','3',NULL,NULL,'x');"),
        (1, "calendar", 0): (1, "USE transit;TRUNCATE TABLE calendar;INSERT INTO calendar (service_id,monday,start_date) VALUES ('WK',1,'2026-03-03');"),
        (1, "stop_times", 0): (2, "USE transit;TRUNCATE TABLE stop_times;INSERT INTO stop_times (trip_id,arrival_time) VALUES ('T','08:05:00'),('T','25:00:00');"),
        (1, "frequencies", 0): (1, "USE transit;TRUNCATE TABLE frequencies;INSERT INTO frequencies (trip_id,monday) VALUES ('T','TRUE');"),
        (1, "pathways", 0): (0, "USE transit;TRUNCATE TABLE pathways;"),
        (3, "t", 0): (1, "USE transit;TRUNCATE TABLE t;INSERT INTO t (a) VALUES ('1');"),
    }
    assert got == want
    problems = {tuple(r) for r in spark.table("transit.script_problems").collect()}
    refused = {(1, t, "refused_file", None, None) for t in ("rider notes", "notes", "twice", "trips", "agency")}
    assert problems == refused | {(1, "shapes", "empty_file", None, None), (1, "stops", "malformed_row", 4, 1)}

    def written():
        return {tuple(p.split("=")[1] for p in os.path.relpath(d, out).split("/")): open(os.path.join(d, f), encoding="utf-8").read() for d, _, names in os.walk(out) for f in names if f.endswith(".txt")}

    assert written() == {tuple(map(str, k)): text for k, (_, text) in want.items()}
    export_archives(frame(spark, rows[3:]), out).collect()
    assert list(written()) == [("3", "t", "0")]


def test_files_are_written_in_place(spark, tmp_path):
    """Each script has one file of a known name: nothing is moved there once all are written."""
    out = str(tmp_path / "scripts")
    archives = frame(spark, [(7, "s", day(1), packed({"t.txt": "a\né\n"}))])
    for target in (out, f"file:{out}"):
        export_archives(archives, target)
        with open(f"{out}/archive_id=7/table=t/chunk=0/script.txt", encoding="utf-8") as f:
            assert f.read() == "USE transit;TRUNCATE TABLE t;INSERT INTO t (a) VALUES ('é');"
