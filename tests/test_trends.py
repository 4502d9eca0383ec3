"""The ranking that follows the stream must equal one over all posts at once, late and repeated lines included."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from kestrel.streaming import trends

START = datetime(2026, 3, 2, 12)


def line(day, user, text):
    when = START + timedelta(day)
    return json.dumps({"created_at": when.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text, "user": {"id_str": user}})


def expected(posts):
    users = defaultdict(set)
    for day, user, text in posts:
        for token in text.lower().split():
            users[day, token].add(user)
    out, first = [], min(day for day, _, _ in posts)
    for day in sorted({d for d, _ in users}):
        if day >= first + 7:
            rows = []
            for token in {t for d, t in users if d == day}:
                n, before = len(users[day, token]), sum(len(users.get((day - i, token), ())) for i in range(1, 8))
                rows.append((7 * (n + 1) / (before + 7), n, token, before))
            rows.sort(key=lambda r: (-r[0], -r[1], r[2]))
            out += [((START + timedelta(day)).date(), i + 1, t, n, b, pytest.approx(s)) for i, (s, n, t, b) in enumerate(rows[:10])]
    return out


def test_batches_equal_the_whole(spark, tmp_path):
    # Posts made up for this test: a word a day, one that spreads, and a first day without words.
    posts = [(0, "u0", "!")] + [(d, f"u{u}", f"common day{d % 4} " + ("Rising " if u < d - 6 else "") + f"w{(d * u) % 13}") for d in range(1, 12) for u in range(6)]
    late = [(3, "u9", "rising late"), (9, "u1", "rising"), (9, "u1", "rising")]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    waves = [[p for p in posts if p[0] < 9], [], [p for p in posts if p[0] >= 9] + late]
    for wave, rows in enumerate(waves):
        values = [line(*p) for p in rows] + ["{"]
        spark.createDataFrame([(i, f"f{wave}", v) for i, v in enumerate(values)], "line_id bigint, source_file string, value string").coalesce(1).write.mode("append").parquet(landing)
        trends.start_trends(spark, landing, out, checkpoint).awaitTermination()
        so_far = [p for w in waves[:wave + 1] for p in w]
        assert sorted(map(tuple, trends.read_trends(spark, out).collect())) == expected(so_far)
    assert min(r.date for r in trends.read_trends(spark, out).collect()) == date(2026, 3, 9)
