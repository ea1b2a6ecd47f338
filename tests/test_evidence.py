"""Fingerprints, companion values, completion times, alerts, coded copies, similar subjects and sites.

All names, values and saves are made up for the tests.
"""

import collections
import hashlib
import itertools
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.plans import deidentify, fingerprints, reports, subjects
from fieldtrail.streaming import edit_alerts
from tests.conftest import log_row, make_tables


def put(field, value, verb="UPDATE"):
    if verb == "INSERT":
        return f"INSERT INTO d (project_id, event_id, record, field_name, value, instance) VALUES (1, 10, '1', '{field}', '{value}', NULL)"
    return f"UPDATE d SET value = '{value}' WHERE project_id = 1 AND record = '1' AND event_id = 10 AND field_name = '{field}' AND instance is NULL"


def plain_fingerprints(rows):
    def text(row):
        return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    days = collections.defaultdict(dict)
    for row in rows:
        days[row[1], None if row[2] is None else row[2] // 10**6][row[0]] = digest(text(row))
    hashes = {day: digest("".join(found[i] for i in sorted(found))) for day, found in days.items()}
    whole = {p: digest("".join(hashes[p, d] for _, d in sorted((d is not None, d) for q, d in days if q == p))) for p, _ in days}
    return {(p, d, len(found), hashes[p, d], whole[p]) for (p, d), found in days.items()}


def test_fingerprints_name_every_changed_day(spark, scratch):
    rng = random.Random(2)
    rows = [log_row(i, rng.choice([None, "x", "é漢", "1:x"]), project_id=i % 3, ts=rng.choice([None, 20240101000000 + i, 20240103000000 + i]),
                    pk=rng.choice([None, "", "7"]), change_reason=rng.choice([None, "-"])) for i in range(90)]

    def log(rows):
        return spark.createDataFrame(random.Random(3).sample(rows, len(rows)), schemas.AUDIT_LOG).repartition(5)

    found = fingerprints.log_fingerprints(log(rows + rows[:20])).collect()
    assert {tuple(r) for r in found} == plain_fingerprints(rows) and len(found) == 9
    assert {tuple(r) for r in fingerprints.log_fingerprints(log(rows), 40).collect()} == plain_fingerprints(rows[:41])
    assert fingerprints.store_fingerprints(log(rows), f"{scratch}/prints") == 89
    stored = fingerprints.read_fingerprints(spark, f"{scratch}/prints")
    later = [log_row(200, "new")]
    assert fingerprints.check_fingerprints(log(rows + later), stored).count() == 0
    first = next(r for r in rows if r[2] is not None)
    changed = [first[:5] + ("tampered",) + first[6:] if r is first else r for r in rows]
    changed = [r for r in changed if not (r[1] == 2 and r[2] is None)] + [log_row(50, "slipped in", project_id=9)]
    findings = {(r.project_id, r.day, r.finding) for r in fingerprints.check_fingerprints(log(changed), stored).collect()}
    assert findings == {(first[1], first[2] // 10**6, "differs"), (2, None, "missing"), (9, 20240105, "new")}
    assert fingerprints.log_fingerprints(log(rows).limit(0)).count() == 0


def form_log():
    """Opens, completes, edits, deletes and reopens one record's form; one save comes late and one is logged without a time."""
    record_gone = "DELETE FROM d WHERE project_id = 1 AND record = '1'"
    return [
        log_row(1, ";\n".join([put("name", "Ann", "INSERT"), put("demo_complete", "0", "INSERT")]), ts=20240101080000),
        log_row(2, ";\n".join([put("demo_complete", "2"), put("name", "Anne")]), ts=20240101200000),
        log_row(3, put("name", "Anna"), ts=20240102080000),
        log_row(4, ";\n".join([record_gone, put("name", "New", "INSERT")]), ts=20240103080000),
        log_row(5, put("name", "Newer"), ts=20240104080000),
        log_row(6, put("email", "late"), ts=20240101210000),
        log_row(7, put("name", "unknown time"), ts=None),
        log_row(8, put("name", "other record"), ts=20240105080000, pk="2"),
    ]


FIELDS = [(1, f, "demo", f, "text") for f in ("name", "email", "demo_complete")]


def plain_peaks(rows, window=600):
    saves = collections.defaultdict(set)
    for r in rows:
        if r[4] == "redcap_data" and r[5] is not None and r[6] is not None and r[2] is not None:
            saves[r[1], r[3]].add((datetime.strptime(str(r[2]), "%Y%m%d%H%M%S"), r[2], r[6]))
    out = {}
    for key, found in saves.items():
        counts = {ts: len({pk for t, _, pk in found if now - timedelta(seconds=window) <= t <= now}) for now, ts, _ in found}
        best = max(counts.values())
        out[key] = (best, min(ts for ts, n in counts.items() if n == best))
    return out


def test_edit_alerts_follow_the_stream(spark, scratch):
    """Saves arrive shuffled over several files and two runs; alerts are written once and copies change nothing."""
    rng = random.Random(4)
    start = datetime(2024, 2, 28, 23, 40)
    rows = [log_row(i, rng.choice(["x", "x", None]), project_id=i % 2, user=rng.choice(["ann", "Ann", "bob"]), pk=rng.choice([None, *map(str, range(12))]),
                    ts=rng.choice([None, *[int((start + timedelta(seconds=60 * rng.randrange(40))).strftime("%Y%m%d%H%M%S"))] * 9])) for i in range(200)]
    rows += rows[:30]
    rng.shuffle(rows)

    def run(part, number):
        spark.createDataFrame(part, schemas.AUDIT_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        edit_alerts.start_edit_alerts(spark, f"{scratch}/log", f"{scratch}/peaks", f"{scratch}/progress", files_per_trigger=1, many=9).awaitTermination()
        found = {(r.project_id, r.log_user): (r.peak_records, r.peak_ts, r.alert) for r in edit_alerts.read_peaks(spark, f"{scratch}/peaks", 9).collect()}
        assert found == {k: (*v, v[0] >= 9) for k, v in plain_peaks(rows[:number]).items()}

    run(rows[:120], 120)
    run(rows[120:], 230)
    alerts = spark.read.parquet(f"{scratch}/peaks").filter("new_alert").groupBy("project_id", "log_user", "stretch").count().collect()
    assert alerts and all(r["count"] == 1 for r in alerts)


def test_edit_alerts_keep_few_groups_of_many_editors(spark, scratch):
    rows = [log_row(i, "x", user=f"editor {i}", project_id=i % 9, pk="1", ts=20240105090000 + i % 60) for i in range(400)]
    spark.createDataFrame(rows, schemas.AUDIT_LOG).coalesce(1).write.parquet(f"{scratch}/log")
    query = edit_alerts.start_edit_alerts(spark, f"{scratch}/log", f"{scratch}/peaks", f"{scratch}/progress")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= edit_alerts.GROUPS
    assert {(r.peak_records, r.alert) for r in edit_alerts.read_peaks(spark, f"{scratch}/peaks").collect()} == {(1, False)}


def test_coded_copy_keeps_intervals_and_no_names(spark, small_project):
    rows = deidentify.deidentified_changes(small_project, "k").collect()
    assert "shifted_time" in rows[0] and not {"value_text", "change_reason", "record_id", "log_user", "group_id"} & set(rows[0].asDict())
    expected = {c: hashlib.sha256(f"k|1|record|{c}".encode()).hexdigest() for c in "123"}
    assert {r.record_code for r in rows} == set(expected.values())
    of_one = sorted((r for r in rows if r.record_code == expected["1"]), key=lambda r: r.shifted_time)
    days = 1 + int(hashlib.sha256(b"k|1|days|1").hexdigest()[:6], 16) % 364
    assert of_one[-1].shifted_time == datetime(2024, 1, 2, 9) - timedelta(days=days)
    assert {r.element_type for r in rows if r.value is not None} == {"checkbox", "select"}
    assert all(r.editor_code != e for r in rows for e in ("alice", "bob"))


def one_apart(a, b):
    if a == b:
        return True
    if not (re.search(r"[^\W\d_]", a) and re.search(r"[^\W\d_]", b)) or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_similar_subjects_match_plain_comparison(spark):
    rng = random.Random(7)
    base = ["anna maria berg", "555-123-4567", "5551234567", "zoë@example.org", "12 long street " * 9, "aaaaaaa", "short", "everybody"]
    rows = [(1, 10, f"r{i}", "note", "Everybody", None) for i in range(11)]
    for i in range(260):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "a", "7", "é"])
        rows.append((rng.choice([1, 1, 2]), rng.choice([10, 11]), f"r{rng.randrange(30)}", rng.choice(["name", "note", "record_id", "kind"]),
                     "".join(text).title().replace(" ", rng.choice([" ", "  ", "\t"])) + rng.choice(["", " "]), rng.choice([None, 2])))
    rows += rows[20:30] + [(1, 10, "r1", "name", None, None)]
    meta = [(p, f, "demo", f, "select" if f == "kind" else "text") for p in (1, 2) for f in ("name", "note", "record_id", "kind")]
    tables = make_tables(spark, record_data=rows, field_meta=meta)
    held = collections.defaultdict(set)
    for p, _, record, field, value, _ in rows:
        text = " ".join((value or "").lower().split())
        if field in ("name", "note") and len(text) >= 6:
            held[p, field, text].add(record)
    agree = collections.defaultdict(set)
    few = [(k, v) for k, v in held.items() if len(v) <= 10]
    for ((p, f, a), left), ((q, g, b), right) in itertools.product(few, few):
        if (p, f) == (q, g) and one_apart(a, b):
            for x, y in itertools.product(left, right):
                if x < y:
                    agree[p, x, y].add(f)
    found = {(r.project_id, r.record_1, r.record_2): (r.agreeing_fields, r.fields) for r in subjects.duplicate_subjects(tables).collect()}
    assert found == {k: (len(v), sorted(v)) for k, v in agree.items()} and len(found) > 50


def test_long_texts_meet_by_short_parts(spark):
    """Only codes and the parts left out travel to where texts meet, not a made-up long text once for each part."""
    text = "a long made-up remark " * 50
    row = spark.createDataFrame([(1, "note", text)], "project_id int, field_name string, text string")
    entries = row.select(F.inline(subjects.text_keys(F.col("text")))).collect()
    for longer in (False, True):
        parts = [e.part for e in entries if e.longer == longer]
        assert len(parts) == subjects.BLOCKS and sum(map(len, parts)) == len(text) + (subjects.BLOCKS - 1) * longer


def test_site_distances_match_plain_comparison(spark):
    rng = random.Random(8)
    rows = [(1, 10, f"r{i}", f, rng.choice(["1", " 1.0", "2", "-3.5", "+4", "x", "", None, "5.", f"{i % 9}.25"]), rng.choice([None, 1, 2])) for i in range(60) for f in ("pulse", "dose")]
    rows += rows[:20]
    member = {f"r{i}": {i % 3 + 1} | ({2} if i % 10 == 0 else set()) for i in range(55)}
    groups = [(1, 10, r, "__GROUPID__", str(g), None) for r, found in member.items() for g in found]
    names = [(1, 1, "A"), (2, 1, "B")]  # the third group no longer exists
    meta = [(1, "pulse", "demo", "", "text"), (1, "dose", "demo", "", "slider"), (1, "__GROUPID__", "demo", "", "select")]
    tables = make_tables(spark, record_data=rows + groups, field_meta=meta, access_groups=names)
    values = collections.defaultdict(list)
    for _, _, record, field, value, _ in {(*r[:5], r[5] or 1) for r in rows}:
        if value is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value.strip()):
            for group in member.get(record, set()) & {1, 2}:
                values[field, group].append(float(value))
    found = {(r.field_name, r.group_id): r for r in subjects.unusual_sites(tables).collect()}
    assert set(found) == set(values) and len(found) == 4
    for (field, group), own in values.items():
        other = values[field, 3 - group]
        distance = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in other) / len(other)) for x in own + other)
        row = found[field, group]
        assert (row.group_values, row.other_values, row.group_name) == (len(own), len(other), "AB"[group - 1])
        assert row.distance == pytest.approx(distance) and row.score == pytest.approx(distance * (len(own) * len(other) / (len(own) + len(other))) ** 0.5)


def test_editing_sessions(spark):
    minutes = [0, 10, 39, 70, 70, 200]
    saves = [log_row(i, "x", ts=int((datetime(2024, 1, 1, 23, 30) + timedelta(minutes=m)).strftime("%Y%m%d%H%M%S")), pk=str(i % 2)) for i, m in enumerate(minutes)]
    tables = make_tables(spark, audit_log=saves + saves[:2] + [log_row(9, "x", ts=None)])
    found = sorted((r.first_ts, r.saves, r.records, r.minutes) for r in reports.editing_sessions(tables).collect())
    assert found == [(20240101233000, 3, 2, 39.0), (20240102004000, 2, 2, 0.0), (20240102025000, 1, 1, 0.0)]
