"""Operators without a simple SQL form, checked against brute-force Python on small built rows."""

import datetime as dt
import random

import pytest
from broadsheet.operators.sessions import sessions

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute_sessions(rows, gap=1800):
    out = {}
    by_user = {}
    for vid, user, art, ts, rt in rows:
        if user is not None:
            by_user.setdefault(user, []).append((ts, vid, art, rt))
    for user, vs in by_user.items():
        vs.sort()
        cur = None
        for ts, vid, art, rt in vs:
            if cur is None or (ts - cur["end"]).total_seconds() > gap:
                cur = {"start": ts, "end": ts, "views": 0, "arts": set(), "rt": 0}
                out[(user, ts)] = cur
            cur["end"] = ts
            cur["views"] += 1
            cur["arts"].add(art)
            cur["rt"] += rt if rt is not None and rt >= 0 else 0
    return sorted((u, s["start"], s["end"], s["views"], len(s["arts"]), s["rt"]) for (u, _), s in out.items())


def test_sessions_match_brute_force_across_days(spark):
    rnd = random.Random(7)
    rows = []
    vid = 0
    for user in ["u1", "u2", "hot", None]:
        t = T0 - dt.timedelta(hours=2)
        for _ in range(400 if user == "hot" else 60):
            # gaps straddle the 30-minute limit, including exactly 30 minutes, and cross midnight
            t += dt.timedelta(seconds=rnd.choice([10, 600, 1800, 1801, 3600, 20000]))
            vid += 1
            rows.append((vid, user, f"a{rnd.randint(1, 5)}", t, rnd.choice([None, -1, 5, 100])))
    df = spark.createDataFrame(rows, "view_id long, user_id string, article_id string, event_ts timestamp, "
                                     "read_time_seconds long").repartition(5)
    got = sorted(tuple(r) for r in sessions(df).collect())
    want = brute_sessions(rows)
    got = [(u, s.replace(tzinfo=None), e.replace(tzinfo=None), v, a, t) for u, s, e, v, a, t in got]
    want = [(u, s.astimezone(dt.timezone.utc).replace(tzinfo=None), e.astimezone(dt.timezone.utc).replace(tzinfo=None),
             v, a, t) for u, s, e, v, a, t in want]
    assert got == want


@pytest.mark.parametrize("paired", [0, 2, 5, 100])
def test_articles_of_shared_visits_match_counting_all_pairs(spark, paired):
    from broadsheet.plans.visits import shared_visits
    draw = random.Random(paired)
    visits = {v: draw.sample([f"a{i:02}" for i in range(25)], draw.choice([1, 2, 3, 4, 9, 20])) for v in range(30)}
    counts = {}
    for read in visits.values():
        for x in read:
            for y in read:
                if x != y:
                    counts[x, y] = counts.get((x, y), 0) + 1
    want = []
    for x in {x for x, _ in counts}:
        best = sorted((-n, b) for (a, b), n in counts.items() if a == x)[:4]
        want += [(x, rank, b, -n) for rank, (n, b) in enumerate(best, 1)]
    read = spark.createDataFrame([(v, a) for v, articles in visits.items() for a in articles], "visit long, article_id string")
    assert sorted(tuple(r) for r in shared_visits(read, 4, paired).collect()) == sorted(want)


def test_as_of_join_matches_looking_through_all_versions(spark):
    from broadsheet.operators.asof import as_of_join
    draw, start = random.Random(3), dt.datetime(2026, 1, 1)

    def times(n):
        return draw.sample([start + dt.timedelta(minutes=20 * i) for i in range(60)], n)

    versions = [(key, ts, f"{key}{ts}") for key, n in (("a", 40), ("b", 3), ("c", 0)) for ts in times(n)] + [("b", None, "b0"), ("d", None, "d0")]
    events = [(i, key, ts) for key in "abcde" for i, ts in enumerate(times(30))]
    want = set()
    for i, key, ts in events:
        valid = [(t or dt.datetime.min, v) for k, t, v in versions if k == key and (t is None or t <= ts)]
        want.add((i, key, ts, max(valid)[1] if valid else None))
    got = as_of_join(spark.createDataFrame(events, "i long, key string, at timestamp"),
                     spark.createDataFrame(versions, "key string, since timestamp, name string"), "key", "at", "since", ["name"])
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(events) and set(rows) == want
